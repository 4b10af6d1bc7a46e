"""SCD Type 2 history of each user's current city and home city, with validity periods by run date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange, utc_day
from roamlake.plans.cities import Zones
from roamlake.plans.visits import HOME_DAYS, is_visit_message

PERIOD_SCHEMA = (
    "user_id bigint, valid_from date, valid_to date, act_city string, home_city string"
)
STATE_COLUMNS = ["act_city", "home_city"]
RUN_DATES_PER_BLOCK = 128


def compute_daily_states(
    events: DataFrame, zones: Zones, run_dates: DayRange, depth: int
) -> DataFrame:
    """Compute the user mart's ``STATE_COLUMNS`` per user and ``run_date``. Unaffected by duplicate events.

    Stays are measured in whole UTC days, so messages can be summarized per user, event day and partition date as the
    zone of the latest message and a flag for multiple zones. A lookback window includes a summary entirely or not at
    all. The number of summaries is bounded by the date range, however active the user is. They are collected once per
    block of run dates, and each run date's window is then filtered from that array without another shuffle.
    """
    first_run = F.lit(run_dates.first)
    last_run = F.lit(run_dates.last)
    partition_range = DayRange(
        DayRange.lookback(run_dates.first, depth).first, run_dates.last
    )
    summaries = (
        zones.zoned(events.filter(is_visit_message() & partition_range.covers()))
        .groupBy("user_id", "date", utc_day("event_ts").alias("day"))
        .agg(
            F.max(F.struct("event_ts", "event_id", "zone_id")).alias("latest"),
            (F.min("zone_id") != F.max("zone_id")).alias("moved"),
        )
    )
    bounds = (
        F.greatest("date", first_run),
        F.least(F.date_add("date", depth - 1), last_run),
    )
    blocks = F.sequence(
        *[
            (F.datediff(run_date, first_run) / RUN_DATES_PER_BLOCK).cast("int")
            for run_date in bounds
        ]
    )
    summary = F.struct(
        "latest.event_ts", "latest.event_id", "latest.zone_id", "moved", "day", "date"
    )
    block_start = F.date_add(first_run, F.col("block") * RUN_DATES_PER_BLOCK)
    block_dates = F.sequence(
        block_start, F.least(F.date_add(block_start, RUN_DATES_PER_BLOCK - 1), last_run)
    )
    in_window = F.filter(
        "days",
        lambda day: (day["date"] <= F.col("run_date"))
        & (day["date"] > F.col("expired")),
    )
    states = (
        summaries.withColumn("block", F.explode(blocks))
        .repartition("user_id", "block")
        .groupBy("user_id", "block")
        .agg(F.sort_array(F.collect_list(summary)).alias("days"))
        .withColumn("run_date", F.explode(block_dates))
        .withColumn("expired", F.date_sub("run_date", depth))
        .select(
            "user_id", "run_date", F.inline(F.array(_current_and_home_zone(in_window)))
        )
        .filter(F.col("zone_id").isNotNull())
    )
    enriched = zones.describe(
        zones.describe(states, act_city="city_name"), "home_zone", home_city="city_name"
    )
    return enriched.select("user_id", "run_date", *STATE_COLUMNS)


def _current_and_home_zone(days: Column) -> Column:
    """Reduce daily summaries, sorted by latest message, to ``zone_id`` and ``home_zone``; both are null if empty."""

    def build_state(zone_id: Column, stay_start: Column, home_zone: Column) -> Column:
        return F.struct(
            zone_id.alias("zone_id"),
            stay_start.alias("since"),
            home_zone.alias("home_zone"),
        )

    def update_state(acc: Column, day: Column) -> Column:
        # The stay's duration runs up to this day, whether it continues or ends here.
        is_home = F.datediff(day["day"], acc["since"]) > HOME_DAYS
        is_same_stay = ~day["moved"] & (day["zone_id"] == acc["zone_id"])
        stay_start = F.when(is_same_stay, acc["since"]).otherwise(day["day"])
        return build_state(
            day["zone_id"],
            stay_start,
            F.when(is_home, acc["zone_id"]).otherwise(acc["home_zone"]),
        )

    null_zone = F.lit(None).cast("bigint")
    return F.aggregate(
        days, build_state(null_zone, F.lit(None).cast("date"), null_zone), update_state
    )


def build_validity_periods(states: DataFrame, last_run_date: date) -> DataFrame:
    """Merge each user's consecutive run dates with the same state. Periods reaching ``last_run_date`` stay open."""
    state_window = Window.partitionBy("user_id", *STATE_COLUMNS).orderBy("run_date")
    return (
        states.withColumn(
            "streak", F.col("run_date") - F.row_number().over(state_window)
        )
        .groupBy("user_id", *STATE_COLUMNS, "streak")
        .agg(F.min("run_date").alias("valid_from"), F.max("run_date").alias("valid_to"))
        .select(
            "user_id",
            "valid_from",
            F.nullif("valid_to", F.lit(last_run_date)).alias("valid_to"),
            *STATE_COLUMNS,
        )
    )


def get_changed_periods(
    history: DataFrame, mart: DataFrame, run_date: date
) -> DataFrame:
    """Return the validity periods closed or opened by the next run date's user mart."""
    current = history.filter("valid_to IS NULL").select(
        "user_id", "valid_from", F.struct(*STATE_COLUMNS).alias("old")
    )
    joined = current.join(
        mart.select("user_id", F.struct(*STATE_COLUMNS).alias("new")), "user_id", "full"
    )
    closed = F.struct(
        "valid_from",
        F.lit(run_date - timedelta(days=1)).alias("valid_to"),
        F.col("old").alias("state"),
    )
    opened = F.struct(
        F.lit(run_date).alias("valid_from"),
        F.lit(None).alias("valid_to"),
        F.col("new").alias("state"),
    )
    changes = joined.filter("NOT old <=> new").select(
        "user_id", F.inline(F.array(closed, opened))
    )
    return changes.filter("state IS NOT NULL").select(
        "user_id", "valid_from", "valid_to", "state.*"
    )
