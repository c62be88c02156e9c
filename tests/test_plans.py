"""Tests for the physical plan properties required to run at scale."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from sirenlake.plans.registry import all_queries
from sirenlake.sources import scratch
from sirenlake.sources.csv_exports import read_csv_exports
from sirenlake.sources.scratch import BROADCAST_LIMIT_SETTING, stage
from sirenlake.sources.splits import SPLIT_BYTES_SETTING

QUERIES = all_queries()


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def test_cleaning_prunes_columns_pushes_down_filters_and_parses_once(
    spark, awkward_tables
):
    plan = get_final_plan(QUERIES["response_by_borough"](spark, awkward_tables))
    scanned_columns = re.findall(
        r"(\w+):string", re.search(r"ReadSchema: (.*)", plan)[1]
    )
    assert set(scanned_columns) == {
        "boro_nm",
        "typ_desc",
        "incident_date",
        "disp_ts",
        "arrivd_ts",
    }
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert all(f"IsNotNull({name})" in pushed_filters for name in scanned_columns)
    assert plan.count("RLIKE") == 2


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("feature_table", 0),
        ("delimited_text_scan", 0),
        ("blank_profile", 1),
        ("cleaning_funnel", 1),
        ("format_validity_profile", 1),
        ("one_row_per_incident", 1),
        ("stage_durations", 1),
        ("top_incident_types", 1),
        ("response_percentiles", 2),
        ("hourly_open_incidents", 3),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(
    spark, awkward_tables, name, shuffles
):
    plan = get_final_plan(QUERIES[name](spark, awkward_tables))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert "Python" not in plan


def test_large_csv_is_parsed_in_parallel_without_shuffle(spark, configure, tmp_path):
    configure(SPLIT_BYTES_SETTING, 1000)
    (tmp_path / "1.csv").write_text("a,b\n" + '1,"x,y"\n' * 1000)
    partition_ids_df = read_csv_exports(spark, str(tmp_path), ["a", "b"]).selectExpr(
        "spark_partition_id()"
    )
    assert not re.search(r"\bExchange ", get_final_plan(partition_ids_df))
    rows_per_partition = Counter(partition_ids_df.collect())
    assert rows_per_partition.total() == 1000
    assert max(rows_per_partition.values()) < 130


def test_lookup_uses_broadcast_join_within_limit_and_skew_join_otherwise(
    spark, configure
):
    facts_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
    )
    key_counts = stage(facts_df.groupBy("key").count())
    assert key_counts.rows == 200_001

    def get_join_plan():
        return get_final_plan(
            facts_df.join(key_counts.for_join(), "key").selectExpr("max(struct(*))")
        )

    assert "BroadcastHashJoin" in get_join_plan()

    configure(BROADCAST_LIMIT_SETTING, 1_000_000)
    configure("spark.sql.shuffle.partitions", 50)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    assert "SortMergeJoin(skew=true)" in get_join_plan()


def test_scratch_folder_is_under_shared_folder(spark):
    assert scratch.scratch_folder(spark).startswith(
        scratch.shared_folder(spark).rstrip("/") + "/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
