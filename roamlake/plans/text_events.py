"""Parse events from sources that send ids, timestamps or coordinates as strings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.parsing import (
    parse_degrees,
    parse_id,
    parse_utc_time,
    trim_to_null,
)
from roamlake.plans.quality import failed_checks

PAYLOAD_PARSERS = {
    "message_id": parse_id,
    "message_from": parse_id,
    "message_to": parse_id,
    "message_ts": parse_utc_time,
    "datetime": parse_utc_time,
    "user": parse_id,
    "subscription_channel": parse_id,
}
POSITION_PARSERS = {
    "lat": partial(parse_degrees, limit=90),
    "lon": partial(parse_degrees, limit=180),
}
FIELD_TYPES = {parse_id: "bigint", parse_utc_time: "timestamp"}
FREE_TEXT_FIELDS = ("reaction_type", "message")


def parse_text_events(raw: DataFrame) -> DataFrame:
    """Deduplicate, flatten and parse events. A field that fails to parse becomes null and is listed in ``bad_fields``.

    Rows with an invalid field keep all their unparsed values in the ``original`` struct.
    """
    parsers = PAYLOAD_PARSERS | POSITION_PARSERS
    original = F.struct(
        *[f"event.{name}" for name in PAYLOAD_PARSERS], *POSITION_PARSERS
    )
    typed_columns = [
        parse(f"original.{name}").alias(name) for name, parse in parsers.items()
    ]
    parse_failures = {
        name: F.col(name).isNull() & trim_to_null(f"original.{name}").isNotNull()
        for name in parsers
    }
    return (
        raw.select("event_id", "event_type", "date", original.alias("original"))
        .distinct()
        .select("event_id", "event_type", *typed_columns, "date", "original")
        .withColumn("bad_fields", failed_checks(parse_failures))
        .withColumn("original", F.when(F.size("bad_fields") > 0, F.col("original")))
    )


def cast_to_log_types(raw: DataFrame) -> DataFrame:
    """Convert rows to the log's data types, parsing the fields that arrived as text and casting the rest.

    As in ``parse_text_events``, a row with invalid fields lists them in ``bad_fields`` and keeps its full input in
    ``original``.
    """
    source_types = dict(raw.select("event.*").dtypes) | dict(
        raw.select(*POSITION_PARSERS).dtypes
    )
    typed_columns, parse_failures = {}, {}
    for name, parse in (PAYLOAD_PARSERS | POSITION_PARSERS).items():
        value = F.col(f"event.{name}" if name in PAYLOAD_PARSERS else name)
        if source_types[name] in ("string", "timestamp_ntz"):
            value = trim_to_null(value.cast("string"))
            typed_columns[name] = parse(value)
        else:
            typed_columns[name] = value.try_cast(FIELD_TYPES.get(parse, "double"))
        parse_failures[name] = typed_columns[name].isNull() & value.isNotNull()
    for name in FREE_TEXT_FIELDS:
        typed_columns[name] = (
            F.col(f"event.{name}") if name in source_types else F.lit(None)
        ).cast("string")
    fields = [
        typed_columns[name].alias(name)
        for name in (*PAYLOAD_PARSERS, *FREE_TEXT_FIELDS)
    ]
    payload = F.when(F.col("event").isNotNull(), F.struct(*fields))
    original = F.when(F.size("bad_fields") > 0, F.struct(*raw.columns))
    validated = raw.withColumn("bad_fields", failed_checks(parse_failures))
    return validated.withColumns(
        {
            "original": original,
            "event": payload,
            "lat": typed_columns["lat"],
            "lon": typed_columns["lon"],
        }
    )


def as_log_rows(parsed: DataFrame) -> DataFrame:
    """Convert parsed events to the log's nested schema."""
    null_fields = [F.lit(None).cast("string").alias(name) for name in FREE_TEXT_FIELDS]
    payload = F.struct(*PAYLOAD_PARSERS, *null_fields).alias("event")
    return parsed.select("event_id", payload, "event_type", "lat", "lon", "date")
