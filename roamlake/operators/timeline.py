"""Skew-resistant window operators that never sort a user's full history in one task.

A window partitioned by user sends all rows of a service account to a single task. These operators split each
history into slices, normally one hour long, and work in two passes. The first pass runs within each slice. The
second is partitioned by ``_lane`` and carries state between slices: boundary rows share one partition per user,
whose size is bounded by the time range, while interior rows stay partitioned by slice.

Hours that sampling identifies as bursts are split further at the sampled events, even if they all have the same
timestamp. Sampling only affects partitioning, not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roamlake.functions.times import HOUR_SECONDS, time_bucket
from roamlake.operators.ranking import top_per_group

USER_KEYS = ("user_id",)
EVENT_ORDER = ("event_ts", "event_id")
POSITIONS_PER_BUCKET = 4_096
EVENTS_PER_SAMPLE = 256
BURST_SAMPLES = 8
# An hour is split into at most 2 ** BURST_BITS slices. Split points are broadcast, so their total is also capped.
BURST_BITS = 9
MAX_SPLIT_POINTS = 200_000

_SLICE, _LANE = "_slice", "_lane"
# Takes the previous value and the current value's column name. Returns 1 if a new run starts, otherwise 0.
_RunStartPredicate = Callable[[Column, str], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. ``slice`` must be non-null and non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column

    @classmethod
    def of_events(
        cls, order: Sequence[str] = EVENT_ORDER, keys: Sequence[str] = USER_KEYS
    ) -> Timeline:
        """Create a timeline of each user's events, ordered by timestamp and ID, in slices of at most one hour."""
        return _EventTimeline(keys, order, time_bucket("event_ts", HOUR_SECONDS))

    @classmethod
    def of_positions(cls, position: str, keys: Sequence[str] = USER_KEYS) -> Timeline:
        """Create a timeline of each user's rows, ordered by the row number column ``position``."""
        return cls(keys, [position], F.floor(F.col(position) / POSITIONS_PER_BUCKET))

    def sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE, self.slice)

    def within(self, part: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, part).orderBy(*self.order)


class _EventTimeline(Timeline):
    """A timeline with hourly slices, where bursts are split into smaller slices."""

    def sliced(self, df: DataFrame) -> DataFrame:
        hourly = super().sliced(df)
        if (split_points := self._cuts(hourly)) is None:
            return hourly
        indexed = hourly.join(split_points, [*self.keys, _SLICE], "left").withColumn(
            "_part", F.lit(0)
        )
        index = F.col("_part")
        for step in (2**bit for bit in reversed(range(BURST_BITS))):
            is_at_or_after_split = F.get("_cuts", index + (step - 1)) <= F.struct(
                *self.order
            )
            indexed = indexed.withColumn(
                "_part", F.when(is_at_or_after_split, index + step).otherwise(index)
            )
        return indexed.select(
            *df.columns, (F.col(_SLICE) * 2**BURST_BITS + index).alias(_SLICE)
        )

    def _cuts(self, hourly: DataFrame) -> DataFrame | None:
        """Return a broadcast table of bursts and their sorted split points (``_cuts``), or ``None`` if there are none.

        Sampling hashes the last sort column, normally the event ID, so the filter is applied at the scan.
        """
        hour_keys = [*self.keys, _SLICE]
        sample_hash = F.xxhash64(self.order[-1])
        sample = hourly.filter(sample_hash % EVENTS_PER_SAMPLE == 0).select(
            *hour_keys, *self.order
        )
        capped_sample = top_per_group(
            sample, hour_keys, [sample_hash], 2**BURST_BITS - 1, "_rank"
        )
        counted = capped_sample.withColumn(
            "_rank", F.max("_rank").over(Window.partitionBy(*hour_keys))
        )
        burst_sample = (
            counted.filter(F.col("_rank") >= BURST_SAMPLES)
            .orderBy(sample_hash)
            .limit(MAX_SPLIT_POINTS)
            .toArrow()
        )
        if not burst_sample.num_rows:
            return None
        split_points = F.sort_array(F.collect_list(F.struct(*self.order))).alias(
            "_cuts"
        )
        return F.broadcast(
            hourly.sparkSession.createDataFrame(burst_sample)
            .groupBy(*hour_keys)
            .agg(split_points)
        )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the user's preceding event, or null for the first event."""
    timeline = Timeline.of_events()
    slice_window = timeline.within(_SLICE)
    lagged = F.lag(F.struct(*columns))
    is_interior = (
        F.lag(_SLICE).over(slice_window).isNotNull()
        & F.lead(_SLICE).over(slice_window).isNotNull()
    )
    return (
        timeline.sliced(events)
        .withColumns(
            {
                "previous": lagged.over(slice_window),
                _LANE: F.when(is_interior, F.col(_SLICE)),
            }
        )
        .withColumn(
            "previous", F.coalesce("previous", lagged.over(timeline.within(_LANE)))
        )
        .drop(_SLICE, _LANE)
    )


def _accumulate(
    df: DataFrame,
    line: Timeline,
    value: Column,
    agg_fn: Callable[[Column], Column],
    wanted: Column,
) -> DataFrame:
    """Return the rows matching ``wanted`` with cumulative aggregates of ``value``.

    ``_inside`` covers the current slice up to and including the row, and ``_before`` covers all earlier slices.
    """
    slice_window = line.within(_SLICE)
    is_last_in_slice = F.col(_LANE).isNull()
    preceding_window = line.within(_LANE).rowsBetween(Window.unboundedPreceding, -1)
    return (
        line.sliced(df)
        .withColumns(
            {
                "_inside": agg_fn(value).over(_cumulative_window(slice_window)),
                _LANE: F.lead(_SLICE).over(slice_window),
            }
        )
        .filter(wanted | is_last_in_slice)
        .withColumn(
            "_before",
            F.when(is_last_in_slice, agg_fn(F.col("_inside")).over(preceding_window)),
        )
        .withColumn(
            "_before",
            F.first("_before", True).over(Window.partitionBy(*line.keys, _SLICE)),
        )
        .filter(wanted)
    )


def with_running_sum(
    df: DataFrame, line: Timeline, value: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value``, including the current row, as the column ``name``."""
    summed = _accumulate(df, line, value, F.sum, wanted=F.lit(True))
    return summed.select(
        *df.columns, (F.col("_inside") + F.coalesce("_before", F.lit(0))).alias(name)
    )


def as_of_join(
    probes: DataFrame, sources: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a ``source`` struct to each probe row with ``columns`` from the user's latest source event.

    Both inputs must have ``user_id`` and ``event_ts``. A source event matches if its timestamp is at or before
    the probe's, with no lookback limit. Ties are broken by highest ``event_id``. ``source`` is null if there
    is no match.
    """
    keys = ["user_id", "event_ts"]
    # Probes also need a tiebreaker so that a burst with identical timestamps can be split.
    tiebreaker = (
        F.col("event_id")
        if "event_id" in probes.columns
        else F.xxhash64(*probes.columns)
    )
    combined = probes.withColumns(
        {"_is_probe": F.lit(True), "_tie": tiebreaker}
    ).unionByName(
        sources.select(
            *keys,
            F.lit(False).alias("_is_probe"),
            F.col("event_id").alias("_tie"),
            F.struct(*columns).alias("_source"),
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of_events(order=["event_ts", "_is_probe", "_tie"])
    matched = _accumulate(
        combined,
        timeline,
        F.col("_source"),
        lambda value: F.last(value, True),
        F.col("_is_probe"),
    )
    return matched.select(
        *probes.columns, F.coalesce("_inside", "_before").alias("source")
    )


def with_lags(df: DataFrame, position: str, column: str, depth: int) -> DataFrame:
    """Add lag columns ``<column>_1`` to ``<column>_<depth>`` with the values from the user's preceding rows.

    ``position`` must number each user's rows without gaps. This lets the last rows of a slice be replicated
    into the next slice, so only one shuffle is needed.
    """
    timeline = Timeline.of_positions(position)
    last_target_slice = F.floor((F.col(position) + depth) / POSITIONS_PER_BUCKET)
    lags = {
        f"{column}_{offset}": F.lag(column, offset).over(timeline.within(_SLICE))
        for offset in range(1, depth + 1)
    }
    return (
        df.withColumn(_SLICE, F.explode(F.sequence(timeline.slice, last_target_slice)))
        .withColumns(lags)
        .filter(F.col(_SLICE) == timeline.slice)
        .drop(_SLICE)
    )


def runs(
    events: DataFrame,
    mark: str,
    breaks: Callable[[Column, Column], Column],
    measures: Mapping[str, Callable[[str], Column]],
    keys: Sequence[str] = USER_KEYS,
) -> DataFrame:
    """Group consecutive events per user (or other ``keys``) into maximal runs and aggregate them (gaps and islands).

    A run ends where ``breaks(previous, current)`` is true for consecutive values of the ``mark`` column, which
    must be non-null. ``measures`` maps columns to aggregate functions that can be reapplied to their own
    partial results, such as sum, min and max.

    Returns the keys, ``run_no`` (starting at 1), ``start_ts``, ``next_ts`` (the start of the next run,
    null for the last) and the measures.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]

    def starts_run(previous: Column, current_col: str) -> Column:
        return F.coalesce(breaks(previous, F.col(current_col)), F.lit(True)).cast(
            "long"
        )

    merged = _merge_partial_runs(
        _compute_partial_runs(events, keys, mark, starts_run, agg_exprs),
        keys,
        starts_run,
        agg_exprs,
    )
    # Number a slice's interior runs relative to the run that starts with its last partial run.
    offset = F.max(F.col("run_no") - F.col("_piece")).over(
        Window.partitionBy(*keys, _SLICE)
    )
    return merged.select(
        *keys,
        (offset + F.col("_piece")).alias("run_no"),
        "start_ts",
        "next_ts",
        *measures,
    )


def _compute_partial_runs(
    events: DataFrame,
    keys: Sequence[str],
    mark: str,
    starts_run: _RunStartPredicate,
    agg_exprs: list[Column],
) -> DataFrame:
    """Compute runs independently within each slice.

    A slice's first run stores its first ``mark`` value in ``_head``; the last run stores its last value in ``_tail``.
    """
    timeline = Timeline.of_events(keys=keys)
    slice_window = timeline.within(_SLICE)
    return (
        timeline.sliced(events)
        .withColumns(
            {
                "_before": F.lag(mark).over(slice_window),
                "_after_ts": F.lead("event_ts").over(slice_window),
            }
        )
        .withColumn(
            "_piece",
            F.sum(starts_run(F.col("_before"), mark)).over(
                _cumulative_window(slice_window)
            ),
        )
        .groupBy(*keys, _SLICE, "_piece")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("_after_ts").alias("next_ts"),
            F.max(F.when(F.col("_before").isNull(), F.col(mark))).alias("_head"),
            F.max(F.when(F.col("_after_ts").isNull(), F.col(mark))).alias("_tail"),
            *agg_exprs,
        )
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    starts_run: _RunStartPredicate,
    agg_exprs: list[Column],
) -> DataFrame:
    """Merge partial runs that continue across slices. Only runs at a slice boundary are assigned a ``run_no``."""
    is_head = F.col("_head").isNotNull()
    is_tail = F.col("_tail").isNotNull()
    is_boundary = F.col(_LANE).isNull()
    merge_window = Window.partitionBy(*keys, _LANE).orderBy(_SLICE, "_piece")
    new_run_count = F.when(
        is_head, starts_run(F.lag("_tail").over(merge_window), "_head")
    ).otherwise(F.col("_piece") - F.lag("_piece").over(merge_window))
    next_ts = F.when(is_tail, F.lead("start_ts").over(merge_window)).otherwise(
        F.col("next_ts")
    )
    return (
        partial_runs.withColumn(_LANE, F.when(~is_head & ~is_tail, F.col(_SLICE)))
        .withColumns({"_new_runs": new_run_count, "next_ts": next_ts})
        .withColumn(
            "run_no",
            F.when(
                is_boundary, F.sum("_new_runs").over(_cumulative_window(merge_window))
            ),
        )
        .groupBy(
            *keys,
            _LANE,
            "run_no",
            F.when(~is_boundary, F.col("_piece")).alias("_inner_piece"),
        )
        .agg(
            F.min(_SLICE).alias(_SLICE),
            F.max("_piece").alias("_piece"),
            F.min("start_ts").alias("start_ts"),
            F.when(F.bool_and(F.col("next_ts").isNotNull()), F.max("next_ts")).alias(
                "next_ts"
            ),
            *agg_exprs,
        )
    )
