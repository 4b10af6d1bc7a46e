"""Audience size and activity metrics per city.

Events are aggregated first. Window partitions then hold at most one row per city and day, or one user's days
or weeks, so a high-volume city or account never skews a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import grid_cell
from roamlake.functions.times import (
    iso_weekday,
    month_start,
    utc_day,
    utc_hour,
    week_start,
)
from roamlake.operators.ranking import top_per_group
from roamlake.plans.cities import Zones
from roamlake.plans.positions import observation_struct, with_local_time
from roamlake.plans.staging import (
    MESSAGE,
    TYPE_COUNT_COLUMNS,
    counts_by_type,
    is_located,
    is_type,
)
from roamlake.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def _aggregate_activity(events: DataFrame, *keys: str) -> DataFrame:
    """Count distinct ``users`` and events by type for each group."""
    return events.groupBy(*keys).agg(
        *counts_by_type(), F.count_distinct("user_id").alias("users")
    )


def _total_events() -> Column:
    messages, reactions, subscriptions = map(F.col, TYPE_COUNT_COLUMNS)
    return messages + reactions + subscriptions


def count_daily_events(zoned_events: DataFrame) -> DataFrame:
    """Count ``events`` per zone and ``event_day``."""
    return zoned_events.groupBy("zone_id", utc_day("event_ts").alias("event_day")).agg(
        F.count("*").alias("events")
    )


def rank_zones_by_activity(zoned_events: DataFrame, zones: Zones) -> DataFrame:
    """Rank all cities, including those with no activity, by user count and by event count."""
    cities = zones.cities.select(
        F.col("city_id").alias("zone_id"), F.col("city_name").alias("zone_name")
    )
    return (
        cities.join(_aggregate_activity(zoned_events, "zone_id"), "zone_id", "left")
        .fillna(0, [*TYPE_COUNT_COLUMNS, "users"])
        .withColumn("user_rank", F.rank().over(Window.orderBy(F.col("users").desc())))
        .withColumn("event_rank", F.rank().over(Window.orderBy(_total_events().desc())))
    )


def rank_zones_by_registration(registrations: DataFrame, zones: Zones) -> DataFrame:
    """Rank cities within each month by the number of users whose first geolocated message was sent there."""
    month_window = Window.partitionBy("month")
    message_registrations = registrations.filter(F.col("basis") == "message")
    counts = message_registrations.groupBy("month", "zone_id").agg(
        F.count("*").alias("new_users")
    )
    return zones.describe(counts, zone_name="city_name").select(
        "month",
        "zone_id",
        "zone_name",
        "new_users",
        (F.col("new_users") / F.sum("new_users").over(month_window)).alias("share"),
        F.rank()
        .over(month_window.orderBy(F.col("new_users").desc()))
        .alias("month_rank"),
    )


def find_hotspots(zoned_events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the grid cells with the most active users in each city."""
    cells = _aggregate_activity(
        zoned_events.withColumns(grid_cell()), "zone_id", "cell_y", "cell_x"
    )
    order_by = [F.col("users").desc(), _total_events().desc(), "cell_y", "cell_x"]
    top_cells = top_per_group(cells, ["zone_id"], order_by, top_n, "spot_rank")
    return top_cells.select(
        "zone_id", "spot_rank", "cell_y", "cell_x", "users", *TYPE_COUNT_COLUMNS
    )


def count_activity_by_period(zoned_events: DataFrame) -> DataFrame:
    """Aggregate activity per zone by day, week and month, with the change in users from the prior calendar period."""
    day = F.col("day")
    start = F.col("period_start")
    grain = F.col("grain")
    period_starts = {"day": day, "week": week_start(day), "month": month_start(day)}
    periods = (
        zoned_events.groupBy("zone_id", "user_id", utc_day("event_ts").alias("day"))
        .agg(*counts_by_type())
        .withColumns(period_starts)
        .unpivot(
            ["zone_id", "user_id", *TYPE_COUNT_COLUMNS],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "zone_id")
        .agg(
            *[F.sum(name).alias(name) for name in TYPE_COUNT_COLUMNS],
            F.count_distinct("user_id").alias("users"),
        )
    )
    prev_start = (
        F.when(grain == "day", start - 1)
        .when(grain == "week", start - 7)
        .otherwise(F.add_months(start, -1))
    )
    window = Window.partitionBy("grain", "zone_id").orderBy(start)
    prev_users = F.when(
        F.lag(start).over(window) == prev_start, F.lag("users").over(window)
    ).otherwise(0)
    return periods.withColumn("user_change", F.col("users") - prev_users)


def count_rolling_active_users(zoned_events: DataFrame) -> DataFrame:
    """Compute exact active user counts per zone over the last 1, 7 and 30 days. Unaffected by duplicate events.

    Each active day emits a +1 delta, then a -1 when the window expires or the user's next active day comes first.
    The counts are running sums of these deltas, which avoids exploding a row for every day of a window.
    """
    day = F.col("event_day")
    names = [f"users_{days}d" for days in ACTIVE_WINDOW_DAYS]

    def delta(effective_day: Column, increments: dict[str, int]) -> Column:
        return F.struct(
            effective_day.alias("event_day"),
            *[F.lit(increments.get(name, 0)).alias(name) for name in names],
        )

    deltas = [
        delta(day, dict.fromkeys(names, 1)),
        *[
            delta(F.least(day + days, F.col("next_day")), {name: -1})
            for days, name in zip(ACTIVE_WINDOW_DAYS, names)
        ],
    ]
    running_window = Window.partitionBy("zone_id").orderBy(day)
    return (
        zoned_events.select(
            "zone_id", "user_id", utc_day("event_ts").alias("event_day")
        )
        .distinct()
        .withColumn(
            "next_day",
            F.lead(day).over(Window.partitionBy("zone_id", "user_id").orderBy(day)),
        )
        .select("zone_id", F.inline(F.array(*deltas)))
        .groupBy("zone_id", day)
        .agg(*[F.sum(name).alias(name) for name in names])
        .withColumns({name: F.sum(name).over(running_window) for name in names})
        .filter(F.col("users_1d") > 0)
        .withColumn("stickiness", F.col("users_1d") / F.col("users_30d"))
    )


def compute_retention(events: DataFrame, zones: Zones) -> DataFrame:
    """Compute weekly retention for cohorts defined by registration zone and week. Unaffected by duplicate events."""
    user_weeks = (
        events.groupBy("user_id", week_start(utc_day("event_ts")).alias("week"))
        .agg(F.min(observation_struct(is_type(MESSAGE) & is_located())).alias("first"))
        .select(
            "week",
            F.min("first").over(Window.partitionBy("user_id")).alias("registration"),
        )
        .select("week", "registration.*")
        .withColumn("cohort_week", week_start(utc_day("event_ts")))
        .filter(F.col("week") >= F.col("cohort_week"))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    # Every member is active in the week of registration, so the largest count is the cohort size.
    cohort_users = F.max("active_users").over(
        Window.partitionBy("zone_id", "cohort_week")
    )
    return (
        zones.zoned(user_weeks)
        .groupBy("zone_id", "cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
        .select(
            "zone_id",
            "cohort_week",
            "weeks_since",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def build_local_hour_profile(zoned_events: DataFrame, zones: Zones) -> DataFrame:
    """Each city's events by local weekday and hour; cities without a time zone are left out."""
    return (
        with_local_time(zoned_events, zones)
        .groupBy(
            "zone_id",
            iso_weekday(utc_day("local_ts")).alias("local_weekday"),
            utc_hour("local_ts").alias("local_hour"),
        )
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .withColumn(
            "share",
            F.col("events") / F.sum("events").over(Window.partitionBy("zone_id")),
        )
    )


def detect_activity_spikes(
    zoned_events: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Find days when a zone's event count is more than ``z_threshold`` standard deviations above its trailing mean.

    Days without events count as 0. The comparison is scaled to exact integer arithmetic, so a day exactly at the
    threshold is never flagged.
    """
    daily = materialize(count_daily_events(zoned_events))
    events = F.col("events").cast("decimal(18, 0)")
    baseline = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-baseline_days, -1)
    )
    total = F.col("total")
    sum_squares = F.col("squares")
    scaled_diff = baseline_days * events - total
    scaled_variance = baseline_days * sum_squares - total * total
    first_day = daily.agg(F.min("event_day")).scalar()
    return (
        daily.withColumns(
            {
                "total": F.sum(events).over(baseline),
                "squares": F.sum(events * events).over(baseline),
            }
        )
        .filter(F.datediff("event_day", first_day) >= baseline_days)
        .filter(
            (scaled_variance > 0)
            & (scaled_diff > 0)
            & (scaled_diff * scaled_diff > z_threshold**2 * scaled_variance)
        )
        .select(
            "zone_id",
            "event_day",
            "events",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
            (scaled_diff.cast("double") / F.sqrt(scaled_variance)).alias("z_score"),
        )
    )
