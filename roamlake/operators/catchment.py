"""Count distinct users within a radius of many places, without generating every user-place pair in dense areas.

Points and places are cogrouped by grid cell in a single shuffle. Skewed cells are salted into blocks by user and place.
A user's points in a cell stay together, so a place's counts can be summed across blocks. See ``clumps`` for the
per-block counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roamlake.functions.geo import squared_chord
from roamlake.operators.clumps import COUNT_COLUMNS, MASK_BITS, count_points_in_block
from roamlake.operators.grid import Grid
from roamlake.scratch import materialize

# Cell width in search radii. At this size, each point is replicated to about 1.5 cells.
RADII_PER_CELL = 8
SPOTS_PER_BLOCK = 200_000
SITES_PER_BLOCK = 100_000
# Sparse cells are bucketed into shared blocks of about this many points.
SPOTS_PER_BUNDLE = 25_000
# A k-d tree node with more sites than this is split in two.
CROWDED_CLUMP_SITES = MASK_BITS


def audiences_within(user_points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Return the ``COUNT_COLUMNS`` for each place position (``lat``, ``lon``) with at least one user within ``km``.

    ``user_points`` is materialized and has ``user_id``, a position, ``events``, ``first_day`` and ``last_day``. A user
    counts as returning if their points in range span more than one day.
    """
    grid = Grid(cell_km=RADII_PER_CELL * km)
    num_buckets = 1 + user_points.count() // SPOTS_PER_BUNDLE
    replicated = grid.cover(user_points, km)
    sites = materialize(grid.place(places.select("lat", "lon").distinct()))
    by_user = _cuts(replicated, SPOTS_PER_BLOCK, "user_parts")
    by_site = _cuts(sites, SITES_PER_BLOCK, "site_parts")
    skewed_cells = F.broadcast(materialize(by_user.join(by_site, "cell", "full")))

    def group_by_block(
        df: DataFrame, key_hash: Column, side: str, other: str
    ) -> GroupedData:
        bucket = F.pmod(F.hash("cell"), F.lit(num_buckets)).alias("bundle")
        salt = F.pmod(key_hash, F.coalesce(f"{side}_parts", F.lit(1))).alias(
            f"{side}_part"
        )
        all_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(f"{other}_parts", F.lit(1)) - 1)
        ).alias(f"{other}_part")
        salted = df.join(skewed_cells, "cell", "left").select(
            *df.columns, bucket, salt, all_salts
        )
        return salted.groupBy("bundle", "user_part", "site_part")

    limit = squared_chord(km)
    leaf_size = CROWDED_CLUMP_SITES
    schema = ", ".join(
        ["lat double", "lon double", *[f"{name} bigint" for name in COUNT_COLUMNS]]
    )
    return (
        group_by_block(replicated, F.hash("user_id"), "user", "site")
        .cogroup(group_by_block(sites, F.hash("lat", "lon"), "site", "user"))
        .applyInArrow(
            lambda left, right: count_points_in_block(left, right, limit, leaf_size),
            schema,
        )
        .groupBy("lat", "lon")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )


def _cuts(df: DataFrame, rows_per_split: int, name: str) -> DataFrame:
    """Return the cells that exceed one block, with their number of splits in the column ``name``."""
    num_splits = F.ceil(F.count("*") / rows_per_split).cast("int")
    return df.groupBy("cell").agg(num_splits.alias(name)).filter(F.col(name) > 1)
