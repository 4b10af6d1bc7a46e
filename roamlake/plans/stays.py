"""Stay point detection: where users dwell, at a much finer granularity than city visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import AXES, squared_chord, unit_vector, vector_to_lat_lon
from roamlake.functions.times import HOUR_SECONDS, seconds_between, time_bucket
from roamlake.plans.cities import Zones

MINUTE_SECONDS = 60
# Summary fields of a segment of events: name -> (source column, aggregate function, merge function).
_FIELDS = {
    "start_ts": ("event_ts", F.min, F.least),
    "end_ts": ("event_ts", F.max, F.greatest),
    "events": ("event_ts", F.count, F.try_add),
    **{axis: (axis, F.sum, F.try_add) for axis in AXES},
    **{f"low_{axis}": (axis, F.min, F.least) for axis in AXES},
    **{f"high_{axis}": (axis, F.max, F.greatest) for axis in AXES},
}


def stay_points(
    located_events: DataFrame,
    zones: Zones,
    km: float = 0.3,
    min_seconds: int = 20 * MINUTE_SECONDS,
    gap_seconds: int = 2 * HOUR_SECONDS,
) -> DataFrame:
    """Find the segments of at least ``min_seconds`` that a user spent in one place, with their centroid and zone.

    A segment is extended minute by minute. It ends when its bounding box diagonal would exceed ``km``, or at an
    inactivity gap of more than ``gap_seconds``. Events are pre-aggregated by minute, so the time range bounds the
    size of the window partitions and collected arrays, even for the most active user.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    is_new_session = (
        seconds_between(F.lag("end_ts").over(user_window), "start_ts") > gap_seconds
    )
    sessions = (
        located_events.withColumns(unit_vector())
        .groupBy("user_id", time_bucket("event_ts", MINUTE_SECONDS))
        .agg(
            *[
                aggregate(source).alias(name)
                for name, (source, aggregate, _) in _FIELDS.items()
            ]
        )
        .withColumn("follows_silence", is_new_session)
        .withColumn("spell", F.count_if("follows_silence").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_FIELDS))).alias("minutes"),
            seconds_between(F.min("start_ts"), F.max("end_ts")).alias("seconds"),
        )
        .filter(F.col("seconds") >= min_seconds)
    )
    minutes = F.col("minutes").cast(sessions.schema["minutes"].dataType.simpleString())
    stays = sessions.select(
        "user_id", F.inline(_extract_long_stays(minutes, km, min_seconds))
    ).withColumns(vector_to_lat_lon())
    return zones.assign(
        stays.select("user_id", "start_ts", "end_ts", "events", "lat", "lon")
    )


def _extract_long_stays(minutes: Column, km: float, min_seconds: int) -> Column:
    """Merge a session's per-minute summaries into segments and keep those of at least ``min_seconds``.

    The accumulator holds the completed segments that are long enough, followed by the current segment.
    """

    def meets_min_duration(segment: Column) -> Column:
        return seconds_between(segment["start_ts"], segment["end_ts"]) >= min_seconds

    def merge_minute(segments: Column, minute: Column) -> Column:
        current = F.element_at(segments, -1)
        completed = F.slice(segments, 1, F.size(segments) - 1)
        merged = {
            name: merge(current[name], minute[name])
            for name, (_, _, merge) in _FIELDS.items()
        }
        within_bounds = sum(
            F.pow(merged[f"high_{axis}"] - merged[f"low_{axis}"], 2) for axis in AXES
        ) <= squared_chord(km)
        extended = F.array_append(
            completed, F.struct(*[value.alias(name) for name, value in merged.items()])
        )
        long_segments = F.when(meets_min_duration(current), segments).otherwise(
            completed
        )
        return F.when(within_bounds, extended).otherwise(
            F.array_append(long_segments, minute)
        )

    return F.filter(
        F.aggregate(
            F.slice(minutes, 2, F.size(minutes)), F.slice(minutes, 1, 1), merge_minute
        ),
        meets_min_duration,
    )
