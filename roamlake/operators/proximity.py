"""Exact fixed-radius joins on points with valid ``lat`` and ``lon``, and bounding box distance predicates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import AXES, squared_chord, unit_vector
from roamlake.operators.grid import Grid
from roamlake.operators.pairs import add_other_prefix
from roamlake.operators.skew import pair_join


def _is_within_distance(deltas: Iterable[Column], radius_km: float) -> Column:
    x, y, z = (delta * delta for delta in deltas)
    return x + y + z <= squared_chord(radius_km)


def other_is_within(radius_km: float) -> Column:
    """Check whether unit vectors ``x, y, z`` and ``other_x, other_y, other_z`` are at most ``radius_km`` apart."""
    return _is_within_distance(
        (F.col(axis) - F.col(f"other_{axis}") for axis in AXES), radius_km
    )


def bounding_box() -> list[Column]:
    """Return the aggregates ``low_x`` to ``high_z`` that define the bounding box of a group's unit vectors."""
    return [
        agg_fn(axis).alias(f"{side}_{axis}")
        for side, agg_fn in (("low", F.min), ("high", F.max))
        for axis in AXES
    ]


def _box_offsets() -> list[tuple[Column, Column]]:
    return [
        (
            F.col(f"other_low_{axis}") - F.col(axis),
            F.col(axis) - F.col(f"other_high_{axis}"),
        )
        for axis in AXES
    ]


def intersects_other_box(radius_km: float) -> Column:
    """Check whether any part of the other side's ``bounding_box`` is within ``radius_km``."""
    return _is_within_distance(
        (F.greatest(below, above, F.lit(0.0)) for below, above in _box_offsets()),
        radius_km,
    )


def contains_other_box(radius_km: float) -> Column:
    """Check whether the other side's ``bounding_box`` is entirely within ``radius_km``."""
    return _is_within_distance(
        (F.least(below, above) for below, above in _box_offsets()), radius_km
    )


def find_candidate_pairs(
    points: DataFrame, others: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return every pair within ``radius_km`` exactly once, along with some false positives.

    Each row of ``others`` is replicated to about 4 grid cells.
    """
    grid = Grid(cell_km=2 * radius_km)
    keys = [*on, "cell"]
    return pair_join(
        grid.place(points), add_other_prefix(grid.cover(others, radius_km), keys), keys
    ).drop("cell")


def distance_join(
    points: DataFrame, others: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the rows of ``others`` within ``radius_km`` that match on the join keys ``on``.

    The columns of ``others`` are prefixed with ``other_``. That side is replicated, so it should be the smaller one.
    Both inputs should be materialized.
    """
    pairs = find_candidate_pairs(
        points.withColumns(unit_vector()),
        others.withColumns(unit_vector()),
        radius_km,
        on,
    )
    return pairs.filter(other_is_within(radius_km)).drop(
        *AXES, *[f"other_{axis}" for axis in AXES]
    )
