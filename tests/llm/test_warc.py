"""WARC archives round-trip, and the fixity audit locates simulated corruption."""

import gzip
import shutil
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest

from sirenlake.llm import fixity, warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

CAPTURED_AT = datetime(2024, 5, 6, tzinfo=UTC)


def write_archive(spark, archive_dir, htmls, ids=None, urls=None, **options):
    urls = urls or [f"https://example.org/{i}" for i in range(len(htmls))]
    pages = make_documents(spark, htmls, ids, url=urls).toDF("page_id", "html", "url")
    return warc.write_warc(
        with_conflicting_columns(pages), str(archive_dir), CAPTURED_AT, **options
    )


def corrupt_record(archive_dir, record):
    content = bytearray((archive_dir / record.file_name).read_bytes())
    content[record.offset + record.length // 2] ^= 1
    (archive_dir / record.file_name).write_bytes(content)


def test_edge_case_pages_round_trip(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", "twice", "twice"]
    ids = [None, *range(len(htmls) - 3), 99, 99]
    urls = [
        None,
        "http://é.org/a b\r\nX: y",
        *["http://example.org/?q=%20"] * (len(htmls) - 2),
    ]
    index = write_archive(spark, tmp_path, htmls, ids, urls, file_bytes=900)

    expected_urls = ["about:blank", "http://%C3%A9.org/a%20b%0D%0AX:%20y", *urls[2:]]
    pages = warc.read_warc(index, str(tmp_path)).collect()
    assert Counter(map(tuple, pages)) == Counter(
        zip(ids, expected_urls, [html or "" for html in htmls])
    )
    content = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    lines = gzip.decompress(content).splitlines()
    assert len({line for line in lines if line.startswith(b"WARC-Record-ID")}) == len(
        htmls
    )
    with pytest.raises(FileExistsError):
        write_archive(spark, tmp_path, ["more"])


def test_audit_reports_location_and_replica_for_each_corruption_type(spark, tmp_path):
    primary = tmp_path / "a [1]"
    mirror = tmp_path / "b"
    rng = Random(1)
    index = write_archive(
        spark, primary, [random_text(rng, 50) for _ in range(180)], file_bytes=12_000
    )
    shutil.copytree(primary, mirror)
    records_by_file = {}
    for record in sorted(index.collect()):
        records_by_file.setdefault(record.file_name, []).append(record)
    corrupted, truncated, deleted, extended, *_ = sorted(
        records_by_file.values(), key=len, reverse=True
    )

    expected = {
        record[:2]: ("same", "same")
        for records in records_by_file.values()
        for record in records
    }
    corrupt_record(primary, corrupted[0])
    corrupt_record(mirror, corrupted[-1])
    expected |= {
        corrupted[0][:2]: ("corrupt", "intact"),
        corrupted[-1][:2]: ("intact", "corrupt"),
    }
    with open(mirror / truncated[0].file_name, "r+b") as file:
        file.truncate(truncated[-2].offset + 5)
    expected |= {
        record[:2]: ("intact", "missing") for record in [truncated[-1], *deleted]
    }
    expected[truncated[-2][:2]] = ("intact", "truncated")
    (mirror / deleted[0].file_name).unlink()
    with open(mirror / extended[0].file_name, "ab") as file:
        expected[extended[0].file_name, file.tell()] = ("missing", "stray")
        file.write(b"tail")
    expected[None, None] = (None, None)

    dirty_index = index.union(index).union(
        spark.createDataFrame([[None] * 5], warc.INDEX_SCHEMA)
    )
    dirty_index = dirty_index.selectExpr("*", "1 AS mirror_state", "2 AS start")
    audit = fixity.audit_replicas(
        dirty_index, str(primary), str(mirror), fan_out=3
    ).collect()
    assert {row[:2]: (row.primary_state, row.mirror_state) for row in audit} == expected
    assert len(audit) == 2 * 180 + 2


def test_tree_comparison_only_traverses_mismatched_branches(spark, tmp_path):
    index = write_archive(spark, tmp_path / "a", [str(i) for i in range(3000)])

    def build_hash_trees(name):
        return fixity.hash_replica(
            index, f"{tmp_path}/a", f"{tmp_path}/{name}", fan_out=4
        )

    before = build_hash_trees("before")
    empty_diff = fixity.compare_trees(before, before)
    assert (empty_diff.ranges.count(), empty_diff.nodes_compared) == (0, 3)

    record = index.where("page_id = 1234").first()
    corrupt_record(tmp_path / "a", record)
    diff = fixity.compare_trees(before, build_hash_trees("after"))
    assert diff.ranges.collect() == [(*record[:2], record.offset + record.length)]
    assert diff.nodes_compared <= 3 + 4 * 6


def test_empty_archive_passes_audit(spark, tmp_path):
    index = write_archive(spark, tmp_path, [])
    assert warc.read_warc(index, str(tmp_path)).collect() == []
    assert (
        fixity.audit_replicas(index, str(tmp_path), f"{tmp_path}/absent").collect()
        == []
    )
