"""An exact k-nearest-neighbour join with no distance limit, for inputs of any size.

Targets are partitioned into tiles with equal row counts, so the work per point does not grow with density.
Each point is first shuffled to its own tile. The few whose k-th match is farther away than another tile's bounding
box are then replicated to those tiles, and only points with several candidates are shuffled for ranking.
Only tile metadata, whose size is bounded by ``MAX_DEPTH``, is shared between tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roamlake.functions.geo import AXES, haversine_km, unit_vector
from roamlake.operators.ranking import top_per_group
from roamlake.operators.tiles import (
    BoundingBoxTree,
    TileSplits,
    find_closest_targets,
    to_vectors,
)
from roamlake.scratch import materialize, materialize_all

TARGETS_PER_TILE = 512
MAX_DEPTH = 16
SAMPLE_PER_TILE = 16
POINTS_PER_GROUP = 50_000
MATCH_SCHEMA = "target_id bigint, target_lat double, target_lon double, is_settled boolean, reach double"


def knn_join(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    k: int = 1,
    tile_size: int = TARGETS_PER_TILE,
) -> DataFrame:
    """Join each point to its ``k`` nearest targets, adding ``target_id``, ``distance_km`` and ``rank``.

    Both sides must have valid ``lat`` and ``lon``. ``keys`` identify a point and the bigint ``target_id``
    identifies a target. Ties are broken by the lowest ``target_id``.
    """
    # Among targets at the same position, only the k lowest ids can appear in the result.
    eligible = top_per_group(targets, ["lat", "lon"], ["target_id"], k, "_rank")
    eligible = materialize(eligible.select("target_id", "lat", "lon")).withColumns(
        unit_vector()
    )
    splits = _build_tile_splits(eligible, tile_size)
    tiled_targets, tiled_points = materialize_all(
        _with_tile(eligible, splits),
        _with_tile(points.withColumns(unit_vector()), splits),
    )
    matches = materialize(_search_tiles(tiled_points, tiled_targets, splits, keys, k))
    candidates = matches.filter("NOT is_settled")
    if splits.depth:
        boundary_points = matches.filter(F.col("reach").isNotNull()).select(
            *tiled_points.columns, "reach"
        )
        replicated = materialize(
            _replicate_to_nearby_tiles(
                boundary_points, _compute_bounding_boxes(tiled_targets, splits.depth), k
            )
        )
        candidates = candidates.unionByName(
            _search_tiles(replicated, tiled_targets, splits, keys, k)
        )

    def with_distance(df: DataFrame) -> DataFrame:
        distance = haversine_km("lat", "lon", "target_lat", "target_lon").alias(
            "distance_km"
        )
        return df.filter(F.col("target_id").isNotNull()).select(
            *points.columns, "target_id", distance
        )

    ranked = top_per_group(
        with_distance(candidates), keys, ["distance_km", "target_id"], k, "rank"
    )
    return ranked.union(
        with_distance(matches.filter("is_settled")).withColumn("rank", F.lit(1))
    )


def _build_tile_splits(targets: DataFrame, tile_size: int) -> TileSplits:
    num_targets = targets.count()
    if num_targets <= tile_size:
        return TileSplits.from_sample(np.empty((0, 3)), depth=0)
    depth = min(math.ceil(math.log2(num_targets / tile_size)), MAX_DEPTH)
    sample_size = SAMPLE_PER_TILE * 2**depth
    sample = (
        targets.sample(min(1.0, sample_size / num_targets), seed=0)
        .select(*AXES)
        .limit(2 * sample_size)
    )
    return TileSplits.from_sample(to_vectors(sample.toArrow()), depth)


def _with_tile(df: DataFrame, splits: TileSplits) -> DataFrame:
    """Replace the unit vector with the ``tile`` that contains it, traversing the split tree one level at a time."""
    tile = F.col("tile")
    columns = df.drop(*AXES).columns
    df = df.withColumn("tile", F.lit(1))
    for start in (2**level for level in range(splits.depth)):
        axis, offset = (
            F.get(
                F.from_json(
                    F.lit(json.dumps(values[start : 2 * start].tolist())),
                    "array<double>",
                ),
                tile - start,
            )
            for values in (splits.axis, splits.offset)
        )
        df = df.withColumn(
            "tile",
            2 * tile + (F.get(F.array(*AXES), axis.cast("int")) > offset).cast("int"),
        )
    return df.select(*columns, tile.cast("bigint"))


def _compute_bounding_boxes(targets: DataFrame, depth: int) -> BoundingBoxTree:
    vector = unit_vector()
    tiles = targets.groupBy("tile").agg(
        F.count("*").alias("size"),
        *[F.min(vector[axis]).alias(f"low_{axis}") for axis in AXES],
        *[F.max(vector[axis]).alias(f"high_{axis}") for axis in AXES],
    )
    return BoundingBoxTree.from_tiles(tiles.toArrow(), depth)


def _replicate_to_nearby_tiles(
    boundary_points: DataFrame, boxes: BoundingBoxTree, k: int
) -> DataFrame:
    """Replicate each point to every tile within its search radius (``reach``), excluding its own tile."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point_idx, tile = boxes.tiles_in_reach(
                to_vectors(batch), batch["reach"].to_numpy(), k
            )
            is_other_tile = tile != batch["tile"].to_numpy()[point_idx]
            points = batch.drop_columns([*AXES, "reach", "tile"]).take(
                point_idx[is_other_tile]
            )
            yield points.append_column("tile", pa.array(tile[is_other_tile]))

    return boundary_points.withColumns(unit_vector()).mapInArrow(
        replicate, boundary_points.drop("reach").schema
    )


def _search_tiles(
    points: DataFrame,
    targets: DataFrame,
    splits: TileSplits,
    keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Match each point to the closest targets in its ``tile``.

    ``is_settled`` marks a point's only match in its own tile when no other tile is as close. If another tile
    may be, one of the point's rows has ``reach`` set to the radius for the follow-up search.

    The points of a skewed tile are salted into groups of bounded size, and its targets are replicated to each group.
    """

    def match_group(group: pa.Table, tile_targets: pa.Table) -> pa.Table:
        if group.num_rows and tile_targets.num_rows:
            point_idx, target_idx, radius = find_closest_targets(
                to_vectors(group), to_vectors(tile_targets), k
            )
        else:
            point_idx = np.arange(group.num_rows)
            target_idx = pa.nulls(group.num_rows, pa.int64())
            radius = np.full(group.num_rows, np.inf)
        _, boundary_distance = splits.locate(to_vectors(group))
        is_interior = (radius < boundary_distance)[point_idx]
        is_repeat = np.diff(point_idx, prepend=-1) == 0
        point_rows = group.drop_columns([*AXES, "group"]).take(point_idx)
        target_rows = tile_targets.take(target_idx)
        return (
            point_rows.append_column("target_id", target_rows["target_id"])
            .append_column("target_lat", target_rows["lat"])
            .append_column("target_lon", target_rows["lon"])
            .append_column(
                "is_settled",
                pa.array(is_interior & (np.bincount(point_idx)[point_idx] == 1)),
            )
            .append_column(
                "reach", pa.array(radius[point_idx], mask=is_interior | is_repeat)
            )
        )

    # Safe to broadcast: one row per tile, so at most 2 ** MAX_DEPTH rows.
    salt_counts = F.broadcast(
        points.groupBy("tile").agg(
            F.ceil(F.count("*") / POINTS_PER_GROUP).alias("groups")
        )
    )

    def group_by_salted_tile(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(salt_counts, "tile").select(*df.columns, salt.alias("group"))
        return salted.withColumns(unit_vector()).groupBy("tile", "group")

    point_salt = F.pmod(F.xxhash64(*keys), F.col("groups"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    schema = f"{points.schema.toDDL()}, {MATCH_SCHEMA}"
    return (
        group_by_salted_tile(points, point_salt)
        .cogroup(group_by_salted_tile(targets, all_salts))
        .applyInArrow(match_group, schema)
    )
