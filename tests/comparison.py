"""Helpers for comparing Spark results against the SQL specifications run in DuckDB."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sirenlake.plans.specs import spec_sql


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    # Comparisons run concurrently, so limit each to one thread.
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def spec_rows(name: str, tables_dir: str) -> list[dict]:
    return run_sql(spec_sql(name), tables_dir).to_pylist()


def assert_matches_spec(df: DataFrame, name: str, tables_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(spec_sql(name), tables_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = _strip_time_zones(actual)
    expected = _strip_time_zones(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    if not actual.equals(expected):
        for found, wanted in zip(actual.to_pylist(), expected.to_pylist()):
            assert all(
                map(_values_match, found.values(), wanted.values())
            ), f"{found} != {wanted}"


def _strip_time_zones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
