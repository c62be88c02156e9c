"""Factories for small test inputs. All incidents and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sirenlake.sources.tables import TABLE_SCHEMAS, table_path

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME`` (Monday, 1 January 2024, 00:00 UTC)."""
    return BASE_TIME + timedelta(seconds=seconds)


def format_date(seconds: float) -> str:
    return f"{timestamp_at(seconds):%m/%d}/{timestamp_at(seconds).year:04}"


def format_timestamp(seconds: float) -> str:
    """Format the time ``seconds`` after ``BASE_TIME`` in the export's timestamp format."""
    return f"{format_date(seconds)} {timestamp_at(seconds):%I:%M:%S} {'AM' if timestamp_at(seconds).hour < 12 else 'PM'}"


def make_incident(
    event_id: object = 1, entered: int = 0, response: int = 300, **fields
) -> dict:
    """Build a valid incident record, dispatched when it is entered and closed an hour later."""
    return {
        "cad_evnt_id": None if event_id is None else str(event_id),
        "create_date": format_date(entered),
        "incident_date": format_date(entered),
        "incident_time": f"{timestamp_at(entered):%H:%M:%S}",
        "nypd_pct_cd": "7",
        "boro_nm": "NORTH",
        "patrl_boro_nm": "NORTH WATCH",
        "geo_cd_x": "5000",
        "geo_cd_y": "5000",
        "radio_code": "1A",
        "typ_desc": "ALARM: SHOP",
        "cip_jobs": "Routine",
        "add_ts": format_timestamp(entered),
        "disp_ts": format_timestamp(entered),
        "arrivd_ts": format_timestamp(entered + response),
        "closng_ts": format_timestamp(entered + 3600),
        "latitude": "1.5",
        "longitude": "-2.5",
    } | fields


def make_revision(revision_id: int, exported_seconds: int, record: dict) -> dict:
    return record | {
        "revision_id": revision_id,
        "exported_at": timestamp_at(exported_seconds),
    }


def make_message(
    msg_id: int, received_seconds: float, record: dict | str | None
) -> dict:
    payload = json.dumps(record) if isinstance(record, dict) else record
    return {
        "msg_id": msg_id,
        "received_at": timestamp_at(received_seconds),
        "payload": payload,
    }


def make_export_lines(
    file_id: int, text: str, first_no: int = 1, step: int = 1
) -> list[dict]:
    """Build the ``export_lines`` rows for one file. Every line must end with a line feed."""
    return [
        {"file_id": file_id, "line_no": first_no + i * step, "line_text": line}
        for i, line in enumerate(text.split("\n")[:-1])
    ]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)
