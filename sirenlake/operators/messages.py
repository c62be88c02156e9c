"""Encoding and decoding broker messages: ``msg_id``, ``received_at`` and a JSON ``payload``.

All transformations are row-wise, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    timestamp_seconds,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import is_timestamp, parse_seconds
from sirenlake.functions.missing import is_blank
from sirenlake.schema import EVENT_ID, INCIDENT_COLUMNS, text_schema

# The timestamp column set at each stage: 0 entered, 1 dispatched, 2 arrived, 3 closed.
STAGE_TIMESTAMPS = ("add_ts", "disp_ts", "arrivd_ts", "closng_ts")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random so that a payload cannot spoof it. It never appears in the output.
_END_SENTINEL = token_hex(8)


def decode(feed: DataFrame, fields: Sequence[str] = INCIDENT_COLUMNS) -> DataFrame:
    """Parse the event id and ``fields`` from the payload and add ``status``.

    Requesting fewer fields is faster. If the payload is not exactly one complete JSON object,
    ``status`` is ``malformed`` and the fields are null. It is ``no_id`` for an object with a blank
    event id and ``ok`` otherwise.

    ``from_json`` stops after the first value and ignores trailing content. Parsing
    ``[<payload>, <sentinel>]`` instead detects trailing content in the same pass.
    """
    schema = ArrayType(text_schema(dict.fromkeys([EVENT_ID, *fields])))
    wrapped_payload = concat(
        lit("["), "payload", lit(f',{{"{EVENT_ID}":"{_END_SENTINEL}"}}]')
    )
    record = f"if(get(values, 1).{EVENT_ID} = '{_END_SENTINEL}', get(values, 0), NULL)"
    malformed = when(col("record").isNull(), "malformed")
    return (
        evaluate_once(feed, values=from_json(wrapped_payload, schema, _STRICT_JSON))
        .withColumn("record", expr(record))
        .select("*", "record.*")
        .withColumn(
            "status", malformed.when(is_blank(EVENT_ID), "no_id").otherwise("ok")
        )
        .drop("values", "record")
    )


def usable_messages(
    feed: DataFrame, fields: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Decode the feed and keep only messages with a non-blank event id."""
    return decode(feed, fields).where(~is_blank(EVENT_ID)).drop("payload", "status")


def reported_stage() -> Column:
    """Return the latest stage with a valid timestamp in the message, or 0 if there is none."""
    return (
        when(is_timestamp("closng_ts"), 3)
        .when(is_timestamp("arrivd_ts"), 2)
        .when(is_timestamp("disp_ts"), 1)
        .otherwise(0)
    )


def with_stage_send_times(raw: DataFrame) -> DataFrame:
    """Add ``sent``, an array of each stage's send time in epoch seconds (null if not sent).

    A stage is sent if the record has an event id and the stage has a valid timestamp. Send times
    are a running maximum, so a stage is never sent before an earlier one.
    """
    stage_times = when(
        ~is_blank(EVENT_ID), array(*map(parse_seconds, STAGE_TIMESTAMPS))
    )
    send_times = ", ".join(
        f"if(moments[{stage}] IS NULL, NULL, array_max(slice(moments, 1, {stage + 1})))"
        for stage in range(len(STAGE_TIMESTAMPS))
    )
    parsed = evaluate_once(raw.select(*INCIDENT_COLUMNS), moments=stage_times)
    return parsed.selectExpr(*INCIDENT_COLUMNS, f"array({send_times}) AS sent")


def encode(records: DataFrame) -> DataFrame:
    """Encode the output of :func:`with_stage_send_times` as one message per sent stage.

    Each payload omits the timestamps of later stages.
    """
    stage_by_column = {name: stage for stage, name in enumerate(STAGE_TIMESTAMPS)}
    payload_fields = (
        when(col("stage") >= stage_by_column.get(name, 0), col(name)).alias(name)
        for name in INCIDENT_COLUMNS
    )
    return (
        records.select(*INCIDENT_COLUMNS, posexplode("sent").alias("stage", "second"))
        .where("second IS NOT NULL")
        .select(
            monotonically_increasing_id().alias("msg_id"),
            timestamp_seconds("second").alias("received_at"),
            to_json(struct(*payload_fields)).alias("payload"),
        )
    )
