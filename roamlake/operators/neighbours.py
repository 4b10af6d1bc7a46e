"""Find each user's nearest neighbours within a group, without generating all pairs in dense areas.

On a multi-resolution grid, the smallest cell around a query user that contains enough group members bounds the search
radius. The radius therefore shrinks as density grows, keeping the candidates to a small multiple of the number requested.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import KM_PER_DEGREE, haversine_km
from roamlake.operators.grid import Grid
from roamlake.operators.pairs import add_other_prefix
from roamlake.operators.ranking import top_per_group
from roamlake.operators.skew import lookup_join, pair_join
from roamlake.scratch import materialize, materialize_all

# Each level halves the cell size; the finest cells are on the order of 10,000 times smaller than the radius.
GRID_LEVELS = 14
SITE_KEYS = ["group", "lat", "lon"]


def find_nearest_in_groups(members: DataFrame, km: float) -> DataFrame:
    """Pair each query user with at least their ``wanted`` nearest neighbours within ``km``, breaking ties by lowest id.

    ``members`` is materialized and has ``group``, ``user_id``, ``lat``, ``lon`` and ``wanted``, which is null for users
    who are only candidates. Returns ``group``, ``user_id``, ``other_user_id`` and ``distance_km``.
    """
    queries = members.filter("wanted IS NOT NULL").select(
        *SITE_KEYS, "user_id", "wanted"
    )
    min_k, max_k = queries.agg(
        F.zeroifnull(F.min("wanted")), F.zeroifnull(F.max("wanted"))
    ).first()
    lowest_ids = top_per_group(
        members.select(*SITE_KEYS, "user_id"), SITE_KEYS, ["user_id"], max_k + 1, "rank"
    )
    sites, ranked = materialize_all(members.groupBy(*SITE_KEYS).count(), lowest_ids)
    candidates = _find_sites_in_range(
        materialize(_with_search_radius(queries, sites, min_k, km)), sites
    )
    distance_rank = F.rank().over(
        Window.partitionBy("group", "user_id").orderBy("distance_km")
    )
    k = F.col("wanted")
    # Only a constant rank limit is pushed below the shuffle, so the few queries with a large k are ranked separately.
    small_k_ranked = (
        candidates.filter(k < 2 * min_k)
        .withColumn("place", distance_rank)
        .filter(F.col("place") <= 2 * min_k)
    )
    nearest = materialize(
        small_k_ranked.union(
            candidates.filter(k >= 2 * min_k).withColumn("place", distance_rank)
        )
        .filter(F.col("place") <= k + 1)
        .withColumn(
            "other_rank",
            F.explode(
                F.sequence(F.lit(1), F.least(k + 2 - F.col("place"), "other_count"))
            ),
        )
    )
    pairs = lookup_join(
        nearest,
        add_other_prefix(ranked, ["group"]),
        ["group", "other_lat", "other_lon", "other_rank"],
    )
    return pairs.filter("user_id != other_user_id").select(
        "group", "user_id", "other_user_id", "distance_km"
    )


def _find_sites_in_range(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Join queries to the sites in range, using one grid for each distinct search radius in a group."""
    grid = Grid(cell_km=2 * F.col("reach_km"))
    join_keys = ["group", "reach_km", "cell"]
    site_cells = materialize(
        grid.place(
            lookup_join(
                sites, queries.select("group", "reach_km").distinct(), ["group"]
            )
        )
    )
    return (
        pair_join(
            grid.cover(queries, F.col("reach_km")),
            add_other_prefix(site_cells, join_keys),
            join_keys,
        )
        .withColumn("distance_km", haversine_km("lat", "lon", "other_lat", "other_lon"))
        .filter("distance_km <= reach_km")
        .select(
            "group",
            "user_id",
            "wanted",
            "distance_km",
            "other_lat",
            "other_lon",
            "other_count",
        )
    )


def _with_search_radius(
    queries: DataFrame, sites: DataFrame, min_k: int, km: float
) -> DataFrame:
    """Add the search radius ``reach_km``: just over the diagonal of the smallest cell with enough neighbours."""

    def explode_grid_levels() -> Column:
        radii = F.transform(
            F.sequence(F.lit(1), F.lit(GRID_LEVELS)),
            lambda level: km / F.pow(2.0, level),
        )

        def to_cell(radius: Column) -> Column:
            cell_size = radius / (KM_PER_DEGREE * math.sqrt(2) * 1.001)
            indices = [
                F.floor(F.col(name) / cell_size).alias(f"{name}_square")
                for name in ("lat", "lon")
            ]
            return F.struct(radius.alias("reach_km"), *indices)

        return F.inline(F.transform(radii, to_cell))

    keys = ["group", "reach_km", "lat_square", "lon_square"]
    counts = (
        sites.select("group", "count", explode_grid_levels())
        .groupBy(*keys)
        .agg(F.sum("count").alias("company"))
    )
    eligible_cells = counts.filter(F.col("company") > min_k)
    return (
        lookup_join(
            queries.select("*", explode_grid_levels()),
            materialize(eligible_cells),
            keys,
            "left",
        )
        .groupBy(*queries.columns)
        .agg(
            F.min(
                F.when(F.col("company") > F.col("wanted"), F.col("reach_km")).otherwise(
                    km
                )
            ).alias("reach_km")
        )
    )
