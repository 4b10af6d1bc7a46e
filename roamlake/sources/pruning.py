"""Data skipping for key and date lookups in large Parquet tables.

Rows are sorted by ``day`` and ``slot`` (a hash of the key) and written in small pages. The slots and days a batch
needs are covered by a limited number of bounding boxes, and the resulting predicate lets the scan skip other pages
using their statistics. Looking up one key on one day reads one page per file containing that day, and avoids the
extra files that directory partitioning would create.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange

NUM_HASH_SLOTS = 2**16
# Slots are aggregated into ranges of this width. Together with the number of days, this bounds the rows collected.
SLOTS_PER_RANGE = 2**10
MAX_PRUNING_BOXES = 48
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


def hash_slot(key_col: str) -> Column:
    return F.pmod(F.hash(F.col(key_col).cast("bigint")), F.lit(NUM_HASH_SLOTS))


class PruningBox(NamedTuple):
    """A range of epoch days and a range of hash slots. All bounds are inclusive."""

    first_day: int
    last_day: int
    low: int
    high: int

    @property
    def days(self) -> DayRange:
        return DayRange.of_day_numbers(self.first_day, self.last_day)


def compute_pruning_boxes(
    df: DataFrame, key_col: str, first_day: Column | int = 0, last_day: Column | int = 0
) -> list[PruningBox]:
    """Return at most ``MAX_PRUNING_BOXES`` boxes covering each row's key and days, merging the closest boxes first."""
    slot = hash_slot(key_col)
    slots_df = df.select(
        F.lit(first_day).alias("first"),
        F.lit(last_day).alias("last"),
        slot.alias("slot"),
    )
    bounds_df = slots_df.groupBy(
        "first", "last", F.floor(F.col("slot") / SLOTS_PER_RANGE)
    ).agg(F.min("slot"), F.max("slot"))
    boxes = sorted(
        PruningBox(first, last, low, high)
        for first, last, _, low, high in bounds_df.collect()
    )

    def gap_before(index: int) -> tuple[int, int, int]:
        box, previous = boxes[index], boxes[index - 1]
        return (
            box.first_day - previous.first_day,
            abs(box.last_day - previous.last_day),
            box.low - previous.high,
        )

    split_indices = sorted(
        sorted(range(1, len(boxes)), key=gap_before, reverse=True)[
            : MAX_PRUNING_BOXES - 1
        ]
    )
    groups = (
        zip(*boxes[start:stop])
        for start, stop in itertools.pairwise([0, *split_indices, len(boxes)])
        if boxes
    )
    return [
        PruningBox(min(first_days), max(last_days), min(lows), max(highs))
        for first_days, last_days, lows, highs in groups
    ]


def build_pruning_predicate(boxes: Sequence[PruningBox], by_day: bool) -> Column:
    """Build a predicate matching rows whose ``slot`` (and ``day``, if ``by_day`` is set) falls within any box."""
    day_clause = " AND day >= {first_day} AND day <= {last_day}" if by_day else ""
    conditions = [
        ("(slot >= {low} AND slot <= {high}" + day_clause + ")").format(**box._asdict())
        for box in boxes
    ]
    return F.expr(" OR ".join(conditions) or "false")
