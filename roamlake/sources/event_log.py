"""Readers for the raw event log and related sources, using explicit schemas."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from roamlake.functions.times import DayRange
from roamlake.sources.folders import (
    list_date_partitions,
    list_partition_values,
    read_date_partitions,
)
from roamlake.sources.tables import TableSpec, CopyOnWriteTable

_PAYLOAD_FIELDS = """
    message_id: bigint, message_from: bigint, message_to: bigint, message_ts: timestamp, datetime: timestamp,
    user: bigint, subscription_channel: bigint
"""
_ENVELOPE_FIELDS = "event_type string, lat double, lon double, date date"

LOG_WITHOUT_IDS_SCHEMA = f"event struct<{_PAYLOAD_FIELDS}, reaction_type: string, message: string>, {_ENVELOPE_FIELDS}"
LOG_SCHEMA = f"event_id bigint, {LOG_WITHOUT_IDS_SCHEMA}"
LOG_WITHOUT_TEXTS_SCHEMA = (
    f"event_id bigint, event struct<{_PAYLOAD_FIELDS}>, {_ENVELOPE_FIELDS}"
)
UPDATE_SCHEMA = (
    f"update_id bigint, received_at timestamp, deleted boolean, {LOG_SCHEMA}"
)
TEXT_LOG_SCHEMA = """
    event_id bigint,
    event struct<
        message_id: string, message_from: string, message_to: string, message_ts: string,
        datetime: string, user: string, subscription_channel: string
    >,
    event_type string, lat string, lon string, date date
"""
# No job computes anything from these fields, so a source may omit them.
OPTIONAL_FIELDS = ("event.reaction_type", "event.message")


class SchemaError(ValueError):
    """Raised when a source is missing a required field or has a field of the wrong type."""


def _find_schema_mismatches(
    expected: StructType, actual: StructType, prefix: str = ""
) -> Iterator[str]:
    """Yield a message for each missing required field or type mismatch. Timestamps without a zone are accepted as UTC."""
    for field in expected:
        field_path = prefix + field.name
        if field.name not in actual.names:
            if field_path not in OPTIONAL_FIELDS:
                yield f"{field_path} is missing"
            continue
        expected_type = field.dataType
        actual_type = actual[field.name].dataType
        if isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            yield from _find_schema_mismatches(
                expected_type, actual_type, f"{field_path}."
            )
        elif expected_type != actual_type and (expected_type, actual_type) != (
            TimestampType(),
            TimestampNTZType(),
        ):
            yield f"{field_path} is {actual_type.simpleString()}, not {expected_type.simpleString()}"


def _read_footer_schema(reader: DataFrameReader, path: str) -> StructType | None:
    """Return the schema inferred from the Parquet footer, or ``None`` if there are no files."""
    try:
        return reader.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _validate_schema(reader: DataFrameReader, path: str, schema: str) -> None:
    """Validate the Parquet footer against ``schema``, since Spark would silently read a missing field as null."""
    actual = _read_footer_schema(reader, path)
    if mismatches := (
        list(_find_schema_mismatches(StructType.fromDDL(schema), actual))
        if actual
        else None
    ):
        raise SchemaError(
            f"{path} does not have the expected layout: {'; '.join(mismatches)}"
        )


def validate_source_schema(
    spark: SparkSession, source: str, schema: str, days: DayRange | None = None
) -> None:
    """Raise ``SchemaError`` if the source, or its first or last partition in ``days``, does not match ``schema``."""
    if not list_partition_values(spark, source, "date"):
        _validate_schema(spark.read, source, schema)
    partitions = list_date_partitions(spark, source, days or DayRange())
    for day in dict.fromkeys(partitions[:1] + partitions[-1:]):
        _validate_schema(
            spark.read.option("basePath", source), f"{source}/date={day}", schema
        )


def read_log(
    spark: SparkSession,
    source: str,
    days: DayRange | None = None,
    schema: str = LOG_SCHEMA,
) -> DataFrame:
    """Validate the source schema and read the raw rows, optionally limited to a ``date`` in ``days``.

    If the source is partitioned by ``date``, only the matching partitions are listed and read, and missing
    partitions are treated as empty. If ``date`` is a regular column, the filter is pushed down to the scan.
    """
    validate_source_schema(spark, source, schema, days)
    if list_partition_values(spark, source, "date"):
        return read_date_partitions(spark, source, schema, days or DayRange())
    df = spark.read.schema(schema).parquet(source)
    return df.filter(days.covers()) if days else df


def read_log_without_ids(
    spark: SparkSession, source: str, days: DayRange | None = None
) -> DataFrame:
    """Read a log without event IDs, preserving its fields and types. All other required log fields must be present."""
    expected = StructType.fromDDL(LOG_WITHOUT_IDS_SCHEMA)
    latest = list_date_partitions(spark, source, days or DayRange())[-1:]
    actual = (
        _read_footer_schema(
            spark.read.option("basePath", source), f"{source}/date={latest[0]}"
        )
        if latest
        else None
    )
    actual = actual or _read_footer_schema(spark.read, source) or expected
    if missing := [
        mismatch
        for mismatch in _find_schema_mismatches(expected, actual)
        if mismatch.endswith("is missing")
    ]:
        raise SchemaError(
            f"{source} does not have the expected layout: {'; '.join(missing)}"
        )
    df = read_log(spark, source, days, actual.toDDL()).drop("event_id")
    return df.select(sorted(df.columns)).withColumn("date", df["date"].cast("date"))


def open_log_table(spark: SparkSession, path: str, **options: str) -> CopyOnWriteTable:
    """Open a date-partitioned log as a copy-on-write table, using the merged schema of all its files."""
    merged_schema = (
        _read_footer_schema(spark.read.option("mergeSchema", True), path)
        if list_partition_values(spark, path, "date")
        else None
    )
    return CopyOnWriteTable(
        spark,
        path,
        TableSpec(
            merged_schema.toDDL() if merged_schema else LOG_SCHEMA,
            ["event_id"],
            "date",
            options=options,
        ),
    )


def read_updates(spark: SparkSession, source: str) -> DataFrame:
    """Read corrections to the log, each either a full replacement of an event or a delete."""
    return read_log(spark, source, schema=UPDATE_SCHEMA)


def read_text_log(spark: SparkSession, source: str) -> DataFrame:
    """Read events from a source that encodes IDs, timestamps and coordinates as strings."""
    return read_log(spark, source, schema=TEXT_LOG_SCHEMA)
