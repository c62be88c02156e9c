"""Tests for landing and reading export files. The malformed CSV data is synthetic."""

import csv
import gzip
import io
import zlib
from collections import Counter
from random import Random

import pytest

from sirenlake.operators.headers import (
    describe_columns,
    header_schema,
    normalize_column_names,
)
from sirenlake.sources.csv_exports import (
    read_csv_by_header,
    read_csv_by_name,
    read_csv_exports,
)
from sirenlake.sources.delimited import read_delimited
from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.landing import land_files, landing_report, with_file_names
from sirenlake.sources.splits import DEFAULT_MAX_SPLIT_BYTES, SPLIT_BYTES_SETTING
from sirenlake.sources.upload import list_folder, upload_files, with_content_checksums
from tests.awkward_city import csv_text
from tests.records import make_export_lines, make_dataframe

COLUMNS = ["a", "b", "c"]

FILES = {
    -1: "header only\n",
    7: "".join(f' line {number}, "é🚨" \\ \n\n' for number in range(60)),
    8: "\n",
}


def make_shuffled_lines(spark, files):
    numbering = {"first_no": -50, "step": 10**15}
    lines = [
        row
        for file_id, text in files.items()
        for row in make_export_lines(file_id, text, **numbering)
    ]
    Random(1).shuffle(lines)
    return with_file_names(make_dataframe(spark, "export_lines", lines))


def read_files(folder):
    return {int(path.stem): path.read_bytes().decode() for path in folder.glob("[!.]*")}


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("lines_per_task", [25, 1_000_000])
def test_landing_preserves_file_bytes(spark, tmp_path, lines_per_task):
    raw_dir = tmp_path / "a lake [new] 100%" / "raw"
    land_files(make_shuffled_lines(spark, FILES), str(raw_dir), lines_per_task)

    assert read_files(raw_dir) == FILES
    assert [path.name for path in raw_dir.parent.iterdir()] == ["raw"]
    assert set(map(tuple, landing_report(spark, str(raw_dir)).collect())) == {
        (f"{file_id}.csv", len(text.encode()), text.count("\n"))
        for file_id, text in FILES.items()
    }
    assert read_delimited(spark, str(raw_dir)).count() == 119


def test_upload_preserves_file_names_and_bytes(spark, configure, tmp_path):
    configure(SPLIT_BYTES_SETTING, 500)
    files = {
        "calls [May] é+100%=.csv": FILES[7].encode(),
        "latin.csv": b"a,b\r\n\xe9,\x00\r\n",
    }
    files |= {"empty.csv": b"", "unterminated.csv": b"\xef\xbb\xbfa,b\n1,2"}
    uncompressed = files | {"packed.csv.gz": b"a,b\n3,4\n"}
    files["packed.csv.gz"] = gzip.compress(uncompressed["packed.csv.gz"])
    source_dir = tmp_path / "source"
    raw_dir = tmp_path / "lake" / "raw"
    source_dir.mkdir()
    for name, content in files.items():
        (source_dir / name).write_bytes(content)

    for _ in range(2):
        upload_files(spark, str(source_dir), str(raw_dir))
    for folder in (source_dir, raw_dir):
        assert {path.name: path.read_bytes() for path in folder.iterdir()} == files
    assert list(raw_dir.parent.iterdir()) == [raw_dir]

    total_bytes = sum(map(len, files.values()))
    assert set(
        with_content_checksums(list_folder(spark, str(raw_dir)), str(raw_dir)).collect()
    ) == {
        (name, len(files[name]), total_bytes, len(content), zlib.crc32(content))
        for name, content in uncompressed.items()
    }
    records = (
        read_csv_exports(spark, str(raw_dir), COLUMNS)
        .where("a IN ('1', '3')")
        .collect()
    )
    assert set(records) == {
        ("unterminated.csv", "1", "2", None),
        ("packed.csv.gz", "3", "4", None),
    }


def test_landing_concatenates_parts_when_file_system_supports_concat(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    concat_settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for key, value in concat_settings.items():
        hadoop_conf.set(key, value)
    try:
        assert FileSystem(spark, str(tmp_path)).can_concatenate
        land_files(
            make_shuffled_lines(spark, FILES), f"{tmp_path}/raw", lines_per_task=25
        )
    finally:
        for key in concat_settings:
            hadoop_conf.unset(key)
    assert read_files(tmp_path / "raw") == FILES


def test_landing_retry_after_failure_replaces_whole_files(spark, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    existing_files = {file_id: "older\n" for file_id in [*FILES, 99]}
    land_files(make_shuffled_lines(spark, existing_files), str(raw_dir))

    original_replace = FileSystem.replace

    def fail_on_file_7(self, source, target):
        if target.endswith("/7.csv"):
            raise OSError("stopped")
        original_replace(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "replace", fail_on_file_7)
        land_files(make_shuffled_lines(spark, FILES), str(raw_dir))
    assert read_files(raw_dir) == existing_files | {-1: FILES[-1]}

    land_files(make_shuffled_lines(spark, FILES), str(raw_dir), lines_per_task=25)
    assert read_files(raw_dir) == existing_files | FILES
    assert landing_report(spark, str(raw_dir)).count() == 4


@pytest.mark.parametrize("split_bytes", [61, 997, DEFAULT_MAX_SPLIT_BYTES])
def test_csv_and_delimited_readers_match_python_reference(
    spark, configure, tmp_path, split_bytes
):
    configure(SPLIT_BYTES_SETTING, split_bytes)
    rng = Random(split_bytes)

    def generate_field():
        length = rng.choice([0, 1, 2, 3, 5, 8, 150 if rng.random() < 0.1 else 4])
        return "".join(rng.choices('ab ,,""\n\\#\té🚨', k=length))

    def generate_records():
        return [[generate_field() for _ in range(rng.randrange(6))] for _ in range(150)]

    files = {
        "minimal.csv": csv_text(generate_records()),
        "all quoted [1].csv": csv_text(generate_records(), csv.QUOTE_ALL),
        "late header+100%.csv": "\n" * 130 + csv_text(generate_records()[:20]),
    }
    folder = write_files(tmp_path, files)

    def pad_or_truncate(values):
        return tuple([*values, None, None, None][:3])

    expected_csv = Counter(
        pad_or_truncate(field or None for field in record)
        for text in files.values()
        for record in list(filter(None, csv.reader(io.StringIO(text))))[1:]
    )
    expected_delimited = Counter(
        pad_or_truncate(line.split(","))
        for text in files.values()
        for line in text.split("\n")[1:-1]
    )
    for reader, expected in [
        (read_csv_exports, expected_csv),
        (read_delimited, expected_delimited),
    ]:
        rows = reader(spark, folder, COLUMNS).collect()
        assert Counter(row[1:] for row in rows) == expected
        assert {row.file_name for row in rows} == set(files)


@pytest.mark.parametrize("split_bytes", [9, DEFAULT_MAX_SPLIT_BYTES])
def test_csv_reader_handles_crlf_line_endings(spark, configure, tmp_path, split_bytes):
    configure(SPLIT_BYTES_SETTING, split_bytes)
    folder = write_files(tmp_path, {"1.csv": 'a,b,c\r\n1,2,3\r\n\r\n4,5,"6,7"\r\n8,,'})
    rows = {row[1:] for row in read_csv_exports(spark, folder, COLUMNS).collect()}
    assert rows == {("1", "2", "3"), ("4", "5", "6,7"), ("8", None, None)}


@pytest.mark.parametrize("split_bytes", [50_000, DEFAULT_MAX_SPLIT_BYTES])
def test_malformed_file_does_not_affect_other_files(
    spark, configure, tmp_path, split_bytes
):
    configure(SPLIT_BYTES_SETTING, split_bytes)
    files = {
        "unclosed.csv": 'a,b,c\n1,"never closed\n' + "x,y,z\n" * 30_000,
        "stray.csv": 'a,b,c\n1,5" nail,"a"b"\r,\n' + '"x","y","z"\n' * 30_000,
        "good.csv": 'a,b,c\n1,"two\nlines",3\n',
    }
    rows = read_csv_exports(spark, write_files(tmp_path, files), COLUMNS).collect()
    assert [row[1:] for row in rows if row.file_name == "good.csv"] == [
        ("1", "two\nlines", "3")
    ]


def test_unescaped_quote_in_multi_split_file_does_not_drop_rows(
    spark, configure, tmp_path
):
    configure(SPLIT_BYTES_SETTING, 200)
    folder = write_files(tmp_path, {"1.csv": 'a,b,c\n1,5" nail,3\n' + "x,y,z\n" * 100})
    row_counts = Counter(
        row[1:] for row in read_csv_exports(spark, folder, COLUMNS).collect()
    )
    assert row_counts == {("1", '5" nail', "3"): 1, ("x", "y", "z"): 100}


@pytest.mark.parametrize("split_bytes", [23, 100, DEFAULT_MAX_SPLIT_BYTES])
def test_malformed_quotes_parse_consistently_across_split_sizes(
    spark, configure, tmp_path, monkeypatch, split_bytes
):
    configure(SPLIT_BYTES_SETTING, split_bytes)
    monkeypatch.setattr("sirenlake.functions.csv_text.MAX_RECORD_BYTES", 60)
    files = {
        "stray": 'a,b,c\n1,5" nail,3\n' + '4,"two\nlines",6" nail\n' * 20,
        "too long": 'a,b,c\n1,"open\n'
        + "x,y,z\n" * 20
        + '2,shut",3\n4,"two\nlines",6\n',
        "unclosed": 'a,b,c\n4,"two\nlines","and\nmore"\n1,"open\n' + "x,y,z\n" * 5,
    }
    rows = read_csv_exports(spark, write_files(tmp_path, files), COLUMNS).collect()
    assert {
        name: Counter(row.b for row in rows if row.file_name == name) for name in files
    } == {
        "stray": {'5" nail': 1, "two\nlines": 20},
        "too long": {'"open': 1, "y": 20, 'shut"': 1, "two\nlines": 1},
        "unclosed": {"two\nlines": 1, '"open': 1, "y": 5},
    }


@pytest.mark.parametrize("field", ["x", '"x,\n"'])
def test_wide_record_drops_only_extra_fields(spark, tmp_path, field):
    text = f"a,b,c\n1,2,3{f',{field}' * 20_998}\n4,5,6\n"
    rows = read_csv_exports(
        spark, write_files(tmp_path, {"1.csv": text}), COLUMNS
    ).collect()
    assert [row[1:] for row in rows] == [("1", "2", "3"), ("4", "5", "6")]


def test_columns_are_resolved_by_header_name_per_file(spark, tmp_path):
    files = {
        "1": 'c,"""A""", b ,a,note\n3,1,2,9,x\n3\n',
        "2": '"x\ny",b\n0,2,9\n',
        "3": "a,b,c\n",
    }
    records_df, layouts_df = read_csv_by_name(
        spark, write_files(tmp_path, files), COLUMNS
    )
    assert set(records_df.collect()) == {
        ("1", "1", "2", "3"),
        ("1", None, None, "3"),
        ("2", None, "2", None),
    }
    assert sorted(layouts_df.collect()) == [
        ("1", [], ["note"], ["a"]),
        ("2", ["a", "c"], ["x\ny"], []),
        ("3", [], [], []),
    ]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_exports(spark, f"{tmp_path}/absent")


def test_column_names_are_inferred_from_header(spark, tmp_path):
    folder = write_files(
        tmp_path, {"1.csv": ' ID ,"""Note"""\n01,"a,b"\n02,"two\nlines"\n'}
    )

    single_line_df = read_csv_by_header(spark, folder)
    assert [dtype for _, dtype in single_line_df.dtypes] == ["string", "string"]
    assert [row[0] for row in single_line_df.collect()] == ["01", "02", 'lines"']

    multiline_df = normalize_column_names(
        read_csv_by_header(spark, folder, quoted_lines=True)
    )
    assert multiline_df.collect() == [("01", "a,b"), ("02", "two\nlines")]
    assert describe_columns(multiline_df).collect() == [
        (1, "ID", "string", True),
        (2, "Note", "string", True),
    ]


def test_normalization_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="collide"):
        normalize_column_names(spark.range(1).selectExpr("id", 'id AS ` "ID"`'))


def test_header_with_unclosed_quote_uses_only_first_line(spark):
    lines_df = make_dataframe(
        spark, "export_lines", make_export_lines(1, 'cad_evnt_id,"open\n1,2\n')
    )
    columns_df = (
        header_schema(lines_df).orderBy("ordinal").select("column_name", "as_expected")
    )
    assert columns_df.collect() == [("cad_evnt_id", True), ("open", False)]


def test_multiline_header_parses_with_non_contiguous_line_numbers(spark):
    text = 'cad_evnt_id,"create\ndate",5" nail,"one\nmore"\n1,"2\n3"\n'
    lines_df = make_dataframe(
        spark, "export_lines", make_export_lines(1, text, first_no=-50, step=10**15)
    )
    names = [
        row.raw_name for row in header_schema(lines_df).orderBy("ordinal").collect()
    ]
    assert names == ["cad_evnt_id", "create\ndate", '5" nail', "one\nmore"]
