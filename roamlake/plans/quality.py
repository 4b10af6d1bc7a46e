"""Row-level validation and daily data quality metrics for the raw log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.columns import is_true
from roamlake.functions.geo import is_valid_position
from roamlake.functions.times import utc_day
from roamlake.plans.staging import (
    MESSAGE,
    REACTION,
    SUBSCRIPTION,
    counts_by_type,
    fatal_checks,
    flat_columns,
    is_event,
    is_type,
)
from roamlake.scratch import materialize


def all_checks() -> dict[str, Column]:
    """Return the fatal checks plus non-fatal checks, whose failures leave an event partially usable."""
    has_coordinate = F.col("lat").isNotNull() | F.col("lon").isNotNull()
    return fatal_checks() | {
        "bad_position": has_coordinate & ~is_valid_position(),
        "no_message_id": is_type(MESSAGE, REACTION)
        & F.col("event.message_id").isNull(),
        "no_channel": is_type(SUBSCRIPTION)
        & F.col("event.subscription_channel").isNull(),
    }


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names of the checks whose failure condition is true."""
    return F.array_remove(
        F.array(*[F.when(checks[name], name).otherwise("") for name in sorted(checks)]),
        "",
    )


def find_invalid_rows(raw: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return distinct raw events that fail a check, with their failure ``reasons`` and row count (``copies``)."""
    return (
        raw.filter(F.size(failed_checks(checks)) > 0)
        .groupBy(*raw.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("reasons", failed_checks(checks))
    )


def build_validation_report(invalid_rows: DataFrame) -> DataFrame:
    """Return one row per invalid event and reason; ``dropped`` marks reasons that exclude it from the marts."""
    return invalid_rows.withColumn("reason", F.explode("reasons")).select(
        "event_id",
        "reason",
        F.col("reason").isin(*fatal_checks()).alias("dropped"),
        "copies",
        "date",
    )


def compute_daily_log_quality(raw: DataFrame) -> DataFrame:
    """Report duplicates, delays and missing positions for every date in the log's range, including empty dates."""
    is_valid_event = F.col("is_event")
    delay = F.col("delay_days")
    counts = {
        "raw_rows": F.sum("count"),
        "repeated_rows": F.sum("count") - F.count("*"),
        "events": F.count_if(is_valid_event),
        "unlocated": F.count_if(is_valid_event & F.col("is_unlocated")),
        "late": F.count_if(delay > 0),
        "early": F.count_if(delay < 0),
    }
    daily_stats = materialize(
        raw.select(*flat_columns(), is_true(is_event()).alias("is_event"))
        .groupBy(
            "event_id",
            "date",
            "is_event",
            F.col("lat").isNull().alias("is_unlocated"),
            F.when(is_valid_event, F.datediff("date", utc_day("event_ts"))).alias(
                "delay_days"
            ),
        )
        .count()
        .groupBy("date")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max(delay).alias("max_delay_days"),
        )
    )
    calendar = daily_stats.agg(F.sequence(F.min("date"), F.max("date")).alias("dates"))
    return (
        calendar.select(F.explode("dates").alias("date"))
        .join(daily_stats, "date", "left")
        .fillna(0, list(counts))
    )


def summarize_detail_layer(detail: DataFrame) -> DataFrame:
    """Summarize the detail layer by ``event_day``, including the number of events logged under another date."""
    return detail.groupBy("event_day").agg(
        *counts_by_type(),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("date") != F.col("event_day")).alias("refiled"),
    )
