"""Exact neighbour counts and density-based clustering for points with valid ``lat`` and ``lon``.

Both avoid enumerating pairs in dense regions. Points at the same position are aggregated into a site, and sites into
small grid cells (the ``clump`` column). A cell that is fully in or out of range is resolved from its bounding box.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import AXES, KM_PER_DEGREE, unit_vector
from roamlake.operators.components import connected_components
from roamlake.operators.grid import cell_number
from roamlake.operators.pairs import add_other_prefix
from roamlake.operators.proximity import (
    bounding_box,
    find_candidate_pairs,
    contains_other_box,
    other_is_within,
    distance_join,
    intersects_other_box,
)
from roamlake.operators.ranking import top_per_group
from roamlake.operators.skew import lookup_join, pair_join, pair_semi_join
from roamlake.scratch import materialize

# Cells on the boundary of a search circle are subdivided while they average more sites than this.
CROWDED_CLUMP_SITES = 256
CELL_SPLIT_FACTOR = 4
MIN_CELL_DEGREES = 2.0**-20


def _cell_size_degrees(km: float) -> float:
    """Return a cell size whose diagonal is shorter than ``km``. It is a power of two so that cells nest."""
    return 2.0 ** math.floor(math.log2(km / KM_PER_DEGREE / 1.5))


def _cell_id(degrees: float) -> Column:
    return cell_number(F.floor(F.col("lat") / degrees), F.floor(F.col("lon") / degrees))


def _aggregate_cells(sites: DataFrame, degrees: float, *measures: Column) -> DataFrame:
    """Return one row per cell with its midpoint, the bounding box of its unit vectors and the given aggregates."""
    return sites.groupBy(_cell_id(degrees).alias("clump")).agg(
        *[((F.min(name) + F.max(name)) / 2).alias(name) for name in ("lat", "lon")],
        *bounding_box(),
        *measures,
    )


def _find_cells_in_range(sites: DataFrame, cells: DataFrame, km: float) -> DataFrame:
    half_diagonal_km = _cell_size_degrees(km) * KM_PER_DEGREE * 0.75
    return find_candidate_pairs(sites, cells, km + half_diagonal_km).filter(
        intersects_other_box(km)
    )


def _count_site_neighbours(sites: DataFrame, km: float) -> DataFrame:
    """Count the ``neighbours`` of a point at each site (``lat``, ``lon``).

    Cells fully inside a site's search circle contribute all their points. Cells on its boundary are subdivided
    while they are dense, and then checked site by site.
    """
    count_aggs = (F.sum("points").alias("points"), F.count("*").alias("sites"))
    degrees = _cell_size_degrees(km)
    pairs = _find_cells_in_range(
        sites.select("lat", "lon", *AXES),
        materialize(_aggregate_cells(sites, degrees, *count_aggs)),
        km,
    )
    resolved = []
    while True:
        boundary_cell = F.when(~contains_other_box(km), F.col("other_clump")).alias(
            "rim"
        )
        counts = materialize(
            pairs.groupBy("lat", "lon", boundary_cell).agg(
                F.sum("other_points").alias("other_points"),
                F.sum("other_sites").alias("sites"),
            )
        )
        resolved.append(counts.filter(F.col("rim").isNull()))
        unresolved = counts.filter(F.col("rim").isNotNull())
        boundary_pairs = unresolved.select("lat", "lon", "rim").withColumns(
            unit_vector()
        )
        avg_sites = unresolved.agg(F.avg("sites")).first()[0] or 0
        if avg_sites <= CROWDED_CLUMP_SITES or degrees <= MIN_CELL_DEGREES:
            break
        subcells = materialize(
            _aggregate_cells(
                sites, degrees / CELL_SPLIT_FACTOR, *count_aggs
            ).withColumn("rim", _cell_id(degrees))
        )
        pairs = pair_join(
            boundary_pairs, add_other_prefix(subcells, ["rim"]), ["rim"]
        ).filter(intersects_other_box(km))
        degrees /= CELL_SPLIT_FACTOR
    cell_sites = add_other_prefix(
        sites.select(_cell_id(degrees).alias("rim"), "points", *AXES), ["rim"]
    )
    resolved.append(
        pair_join(boundary_pairs, cell_sites, ["rim"]).filter(other_is_within(km))
    )
    in_range = functools.reduce(
        DataFrame.union, [df.select("lat", "lon", "other_points") for df in resolved]
    )
    return in_range.groupBy("lat", "lon").agg(
        (F.sum("other_points") - 1).alias("neighbours")
    )


def with_neighbour_counts(points: DataFrame, km: float) -> DataFrame:
    """Add ``neighbours``, the number of other points at most ``km`` away."""
    sites = (
        points.groupBy("lat", "lon")
        .agg(F.count("*").alias("points"))
        .withColumns(unit_vector())
    )
    return lookup_join(
        points, _count_site_neighbours(materialize(sites), km), ["lat", "lon"]
    )


def _find_linked_cells(sites: DataFrame, km: float) -> DataFrame:
    """Return edges (``src``, ``dst``) between cells that have a pair of sites at most ``km`` apart.

    One representative site per cell confirms most edges. Only the remaining candidates are checked against every site.
    """
    cells = _aggregate_cells(
        sites, _cell_size_degrees(km), F.min(F.struct(*AXES)).alias("member")
    )
    cells = materialize(cells.select("*", "member.*").drop("member"))
    edge_keys = ["clump", "other_clump"]
    pairs = materialize(
        _find_cells_in_range(sites, cells, km)
        .filter(F.col("clump") < F.col("other_clump"))
        .select(*edge_keys, *AXES, other_is_within(km).alias("proven"))
    )
    confirmed = pairs.filter("proven").select(*edge_keys).distinct()
    unconfirmed = materialize(
        lookup_join(pairs.filter(~F.col("proven")), confirmed, edge_keys, "left_anti")
    )
    matched = pair_semi_join(
        unconfirmed,
        add_other_prefix(sites.select("clump", *AXES)),
        ["other_clump"],
        other_is_within(km),
    )
    return confirmed.union(matched.select(*edge_keys)).toDF("src", "dst")


def _filter_small_groups(
    df: DataFrame, group: str, key: str, max_size: int
) -> DataFrame:
    """Keep the groups with at most ``max_size`` rows. Larger groups are truncated before the shuffle."""
    top_rows = top_per_group(df, [group], [key], max_size + 1, "_rank")
    with_size = top_rows.withColumn(
        "_size", F.max("_rank").over(Window.partitionBy(group))
    )
    return with_size.filter(F.col("_size") <= max_size).select(df.columns)


def _cluster_core_cells(core_points: DataFrame, key: str, km: float) -> DataFrame:
    """Return the ``area_id`` of each cell that contains core points."""
    sites = core_points.groupBy("clump", "lat", "lon").agg(F.min(key).alias("lowest"))
    sites = materialize(sites.withColumns(unit_vector()))
    components = connected_components(_find_linked_cells(sites, km)).withColumnRenamed(
        "node", "clump"
    )
    cells = materialize(
        sites.groupBy("clump")
        .agg(F.min("lowest").alias("lowest"))
        .join(components, "clump", "left")
        .withColumn("component", F.coalesce("component", "clump"))
    )
    area_ids = cells.groupBy("component").agg(F.min("lowest").alias("area_id"))
    return materialize(
        lookup_join(cells, area_ids, ["component"]).select("clump", "area_id")
    )


def with_dense_areas(
    points: DataFrame, key: str, km: float, min_neighbours: int
) -> DataFrame:
    """Add ``is_core`` and ``area_id`` to materialized points using grid-based DBSCAN (Gan and Tao, 2015).

    A core point has at least ``min_neighbours`` others within ``km``. Connected core points form an area,
    identified by its lowest core ``key``. A non-core point gets the lowest ``area_id`` of the core points in range,
    or null. All points in a cell are within range of each other, so neighbours are enumerated only for points in
    sparse cells, and connected components are computed over cells.
    """
    with_cell = points.withColumn("clump", _cell_id(_cell_size_degrees(km)))
    other_key = f"other_{key}"
    sparse = materialize(
        _filter_small_groups(with_cell, "clump", key, min_neighbours).select(
            key, "lat", "lon"
        )
    )
    # Pair each non-core point (``other_key``) with every point in range, including itself.
    pairs = materialize(
        _filter_small_groups(
            distance_join(with_cell, sparse, km).select(other_key, key, "clump"),
            other_key,
            key,
            min_neighbours,
        )
    )
    non_core_ids = pairs.filter(F.col(key) == F.col(other_key)).select(key)
    core_points = with_cell.join(non_core_ids, key, "left_anti")
    areas = _cluster_core_cells(core_points, key, km)
    border_areas = (
        pairs.join(non_core_ids, key, "left_anti")
        .join(areas, "clump")
        .groupBy(other_key)
        .agg(F.min("area_id"))
    )
    non_core = points.join(non_core_ids, key, "left_semi").join(
        border_areas.toDF(key, "area_id"), key, "left"
    )
    core = lookup_join(core_points, areas, ["clump"]).select(
        *points.columns, F.lit(True).alias("is_core"), "area_id"
    )
    return core.unionByName(non_core.withColumn("is_core", F.lit(False)))
