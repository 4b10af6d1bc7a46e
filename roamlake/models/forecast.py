"""Forecast daily event counts per city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange, iso_weekday, utc_day
from roamlake.scratch import materialize

# All past days contribute to a city's level, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 14
# Weight of the most recent day, scaled up because the weighted median requires integer weights.
FULL_WEIGHT = 10**6
GROWTH_DAYS = 28
# When estimating a city's level, daily counts are capped at this many Poisson standard deviations above its median.
SPIKE_DEVIATIONS = 4


def _estimate_seasonality_and_trend(history: DataFrame) -> DataFrame:
    """Estimate a seasonal ``factor`` per ``weekday``, relative to the centred 7-day mean, and the daily ``growth``.

    Both are medians of the daily totals across cities, so they are robust to spikes. The windows process only one row
    per day.
    """
    by_day = Window.orderBy(F.unix_date("event_day"))
    week = by_day.rangeBetween(-3, 3)
    month_ago = by_day.rangeBetween(-GROWTH_DAYS, -GROWTH_DAYS)
    ratio = F.when(
        F.count("*").over(week) == 7, F.try_divide("events", F.avg("events").over(week))
    )
    growth = (
        F.log(F.try_divide("events", F.sum("events").over(month_ago))) / GROWTH_DAYS
    )
    return (
        history.groupBy("event_day", "weekday")
        .agg(F.sum("known").alias("events"))
        .withColumns({"ratio": ratio, "growth": growth})
        .withColumn("growth", F.median("growth").over(Window.partitionBy()))
        .groupBy("weekday", "growth")
        .agg(F.median("ratio").alias("factor"))
    )


def activity_forecast(
    zoned_events: DataFrame, run_date: date, horizon: int = 14
) -> DataFrame:
    """Forecast each zone's event counts for the ``horizon`` days after the run date, alongside the ``actual`` counts.

    The forecast is the zone's level, with spikes capped, times a weekday factor and a trend shared by all zones.
    It is fitted on all events that had both occurred and been ingested by the run date. A day with no events in any
    zone is treated as missing data.
    """
    day = utc_day("event_ts")
    daily_counts = materialize(
        zoned_events.groupBy("zone_id", day.alias("event_day")).agg(
            F.count("*").alias("actual"),
            F.count_if(F.greatest("date", day) <= run_date).alias("known"),
        )
    )
    history = daily_counts.filter(F.col("known") > 0)
    future = DayRange.following(run_date, horizon)
    days = F.concat(
        history.agg(F.collect_set("event_day")).scalar(),
        F.sequence(F.lit(future.first), F.lit(future.last)),
    )
    date_spine = materialize(
        history.select("zone_id")
        .distinct()
        .withColumn("days", days)
        .select("zone_id", F.explode("days").alias("event_day"))
        .join(daily_counts, ["zone_id", "event_day"], "left")
        .fillna(0)
        .withColumn("weekday", iso_weekday("event_day"))
    )
    days_ahead = F.datediff("event_day", F.lit(run_date))
    seasonality_and_trend = _estimate_seasonality_and_trend(
        date_spine.filter(days_ahead <= 0)
    )

    by_zone = Window.partitionBy("zone_id")
    adjusted = F.col("adjusted")
    median = F.col("median")
    weight = F.when(
        days_ahead <= 0, F.ceil(FULL_WEIGHT * F.pow(2.0, days_ahead / HALF_LIFE_DAYS))
    ).otherwise(0)
    capped = F.least(adjusted, median + SPIKE_DEVIATIONS * F.sqrt(median + 1))
    level = F.try_divide(
        F.sum(weight * capped).over(by_zone), F.sum(weight).over(by_zone)
    )
    return (
        date_spine.join(F.broadcast(seasonality_and_trend), "weekday", "left")
        .fillna({"factor": 1.0, "growth": 0.0})
        .withColumn("factor", F.col("factor") * F.exp(F.col("growth") * days_ahead))
        .withColumn("adjusted", F.when(weight > 0, F.try_divide("known", "factor")))
        .withColumn("median", F.percentile(adjusted, 0.5, weight).over(by_zone))
        .select(
            "zone_id",
            "event_day",
            "actual",
            (F.zeroifnull(level) * F.col("factor")).alias("forecast"),
        )
        .filter(days_ahead > 0)
    )
