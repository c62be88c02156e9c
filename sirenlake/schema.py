"""Column definitions and table schemas for dispatch records."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_ID = "cad_evnt_id"

# The fields of an exported dispatch record, in file order. All are ingested as strings.
INCIDENT_COLUMNS = (
    "cad_evnt_id",
    "create_date",
    "incident_date",
    "incident_time",
    "nypd_pct_cd",
    "boro_nm",
    "patrl_boro_nm",
    "geo_cd_x",
    "geo_cd_y",
    "radio_code",
    "typ_desc",
    "cip_jobs",
    "add_ts",
    "disp_ts",
    "arrivd_ts",
    "closng_ts",
    "latitude",
    "longitude",
)

# The id, type, time and location columns used to preview the data.
OVERVIEW_COLUMNS = (
    "cad_evnt_id",
    "incident_date",
    "incident_time",
    "boro_nm",
    "typ_desc",
    "latitude",
    "longitude",
)

# The only features a model may use. All are known at dispatch time, which avoids data leakage.
FEATURE_COLUMNS = (
    "boro_nm",
    "typ_desc",
    "hour_of_day",
    "day_of_week",
    "is_night",
    "is_weekend",
)


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


INCIDENT_SCHEMA = text_schema(INCIDENT_COLUMNS)

CLEAN_SCHEMA = StructType(
    [
        *INCIDENT_SCHEMA,
        StructField("response_time_mins", DoubleType()),
        StructField("hour_of_day", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("is_night", IntegerType()),
        StructField("is_weekend", IntegerType()),
        StructField("slow_response", IntegerType()),
    ]
)

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

REVISION_SCHEMA = StructType(
    [
        *INCIDENT_SCHEMA,
        StructField("revision_id", LongType()),
        StructField("exported_at", TimestampType()),
    ]
)
