"""Check that stores reach the same state regardless of batching, replays or interruptions."""

from datetime import date
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from sirenlake.operators.revisions import CleanStore, RawStore
from sirenlake.plans.revisions.queries import merge_revisions, refresh_clean_days
from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.key_filters import anti_join_keys
from sirenlake.sources.scratch import BROADCAST_LIMIT_SETTING, stage
from sirenlake.sources.tables import read_raw_incidents, read_table
from tests.comparison import assert_matches_spec
from tests.records import timestamp_at, make_dataframe, make_incident, make_revision

DAY = 86_400


def test_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_tables, tmp_path
):
    revisions_df = read_table(spark, awkward_tables, "incident_revisions")
    store = RawStore(spark, f"{tmp_path}/a store")
    store.create_if_absent(read_raw_incidents(spark, awkward_tables))
    for batch in (2, 0, 1, 2):
        store.merge(revisions_df.where(f"revision_id % 3 = {batch}"))

    assert_matches_spec(store.read(), "merge_revisions", awkward_tables)
    missing_key_df = revisions_df.where("coalesce(trim(cad_evnt_id), '') = ''").select(
        "revision_id"
    )
    quarantined_df = store.quarantine.read().select("revision_id")
    assert sorted(quarantined_df.collect()) == sorted(missing_key_df.collect()) != []

    version = store.table.version
    store.merge(revisions_df)
    assert store.table.version == version


@pytest.mark.parametrize("hot_key", ["NULL", "''", "'4'", "'5'"])
def test_anti_join_avoids_partition_skew_with_hot_key(spark, configure, hot_key):
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 30)
    skewed_df = spark.range(0, 60_000, 1, 20).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id)) AS key"
    )
    even_keys = stage(spark.range(0, 60_000, 2).selectExpr("string(id) AS key"))

    unmatched_df = anti_join_keys(skewed_df, "key", even_keys)
    rows_per_partition = [
        row[1] for row in unmatched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == (20_000 if hot_key == "'4'" else 40_000)
    assert max(rows_per_partition) < 3 * median(rows_per_partition)


def test_refresh_rewrites_only_changed_date_partitions(spark, tmp_path):
    incidents = [make_incident(day, entered=day * DAY) for day in range(4)]
    incidents.append(make_incident("undated", incident_date="unknown"))
    revisions = [
        make_revision(1, 0, make_incident(1, entered=DAY, response=900)),
        make_revision(2, 0, make_incident(2, entered=2 * DAY, arrivd_ts=None)),
        make_revision(3, 0, make_incident(3, entered=9 * DAY)),
    ]
    store = CleanStore(spark, str(tmp_path))
    store.create_if_absent(make_dataframe(spark, "raw_incidents", incidents))
    before = store.table.folders()
    store.refresh(make_dataframe(spark, "incident_revisions", revisions))
    after = store.table.folders()

    assert set(before) - set(after) == {"2024-01-03", "2024-01-04"}
    assert {day for day in after if after[day] != before.get(day)} == {
        "2024-01-02",
        "2024-01-10",
    }
    assert len(store.table.superseded_folders()) == 3
    assert {row[0]: row[1:] for row in store.changes_since(1).collect()} == {
        None: (1, 1, 0, 300),
        date(2024, 1, 1): (1, 1, 0, 300),
        date(2024, 1, 2): (1, 1, 1, 900),
        date(2024, 1, 3): (1, 0, 0, 0),
        date(2024, 1, 4): (1, 0, 0, 0),
        date(2024, 1, 10): (0, 1, 0, 300),
    }
