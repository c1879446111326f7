"""Spatial partitioning of shapes into square tiles, and joins between parts in the same tile.

A *part* is the portion of one shape in one tile: the shape's attributes, the ``TILE`` key, its
bounds within the tile, and ``rings`` holding its edges there. Tile sizes are powers of two, so
tiles of different sizes nest and their boundaries are exactly representable as doubles.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.names import as_column
from tallyward.functions.shapes import BOUNDS, sum_squared_edge_lengths, vertex_count
from tallyward.operators.joins import join_left
from tallyward.operators.reshape import union_by_name, union_tagged
from tallyward.operators.spatial.batches import (
    get_bounding_boxes,
    map_slices,
    to_numeric_matrix,
)
from tallyward.operators.spatial.layers import with_bounds
from tallyward.operators.spatial.rings import Rings, bisect_into_tiles
from tallyward.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_measured,
    apply_join_hint,
)

# Use integer keys, because Spark normalizes floating-point keys, which causes a second shuffle.
TILE = ("tile_size", "tile_x", "tile_y")
PART_COLUMNS = {
    **dict.fromkeys(TILE, "bigint"),
    **dict.fromkeys(BOUNDS, "double"),
    "vertices": "bigint",
    "rings": "array<binary>",
}

_EXTENT_SQL = "greatest(max_x - min_x, max_y - min_y)"
# Temporary column for tile sizing: sum of squared edge lengths of a shape, or a part in its tile.
_REACH = "_reach"
# Below this vertex count, a shape's edges cost less than its bounding box, regardless of length.
_SMALL_SHAPE_VERTICES = 64


@dataclass(frozen=True)
class TileLimits:
    """Workload limits per tile and per task. These affect performance, never results."""

    # Initial tile size, rounded up to a power of two. Estimated from the shapes by default.
    tile_size: int | None = None
    # Tiles with more vertices are subdivided, provided their shapes are small enough.
    vertices_per_tile: int = 8192
    # Subdividing cannot separate stacked shapes, so they go into salt buckets (lanes) of this size.
    parts_per_lane: int = 512
    # Shapes spanning more tiles are split in multiple passes, with a shuffle between passes.
    tiles_across: int = 64
    vertices_per_task: int = 2_000_000


DEFAULT_LIMITS = TileLimits()


@dataclass(frozen=True)
class MeasuredShapes:
    """Checkpointed planar shapes with bounds and ``vertices`` columns, plus summary statistics."""

    rows: DataFrame
    count: int
    vertices: int
    greatest_extent: float
    tile_size: int

    @classmethod
    def of(cls, shapes_df: DataFrame) -> "MeasuredShapes":
        squared_lengths = F.when(
            F.col("vertices") > _SMALL_SHAPE_VERTICES, sum_squared_edge_lengths("geom")
        )
        checkpointed_df, stats = checkpoint_measured(
            with_bounds(shapes_df).withColumn("vertices", vertex_count("geom")),
            count=F.expr("count(*)"),
            vertices=F.expr("coalesce(sum(vertices), 0)"),
            greatest_extent=F.expr(f"coalesce(max({_EXTENT_SQL}), 0D)"),
            tile_size=_estimate_tile_size(squared_lengths).cast("bigint"),
        )
        return cls(checkpointed_df, **stats)


@dataclass(frozen=True)
class Tiling:
    """Checkpointed parts, with the statistics used to plan downstream steps."""

    parts: DataFrame
    limits: TileLimits
    tasks: int
    # An upper bound, which is exact when it exceeds ``parts_per_lane``.
    most_parts_in_a_tile: int

    def attributes(self) -> list[str]:
        return [name for name in self.parts.columns if name not in PART_COLUMNS]

    def select(
        self, *attributes: Column | str, where: Column | str = "true"
    ) -> "Tiling":
        """Filter the parts and select their attributes, keeping the same tiles."""
        return replace(
            self, parts=self.parts.filter(where).select(*attributes, *PART_COLUMNS)
        )

    def lanes_by_tile(self, group_cols: Sequence[str] = ()) -> DataFrame | None:
        """Return skewed tiles with their salt bucket count (``lanes``), or None without skew."""
        if self.most_parts_in_a_tile <= self.limits.parts_per_lane:
            return None
        num_buckets = F.ceil(F.count("*") / self.limits.parts_per_lane).alias("lanes")
        return broadcast_if_small(
            self.parts.groupBy(*group_cols, *TILE).agg(num_buckets).filter("lanes > 1")
        )


def partition_into_tiles(
    shapes_df: DataFrame,
    limits: TileLimits = DEFAULT_LIMITS,
    separately_by: Sequence[str] = (),
) -> Tiling:
    """Partition planar shapes into tiles, subdividing overloaded tiles while that reduces load.

    Groups defined by ``separately_by`` are independent, so each is subdivided only as needed.
    """
    measured = MeasuredShapes.of(shapes_df)
    num_tasks = _task_count(measured, limits)
    parts_df = _split_into_initial_tiles(measured, num_tasks, limits)
    tile_keys = [*separately_by, *TILE]
    finished_dfs = []
    max_parts = limits.parts_per_lane
    while True:
        parts_df = checkpoint(parts_df)
        overloaded_df, stats = checkpoint_measured(
            _find_overloaded_tiles(parts_df, tile_keys, limits),
            tiles=F.count("*"),
            to_refine=F.count("finer"),
            most_parts=F.expr("max(IF(finer IS NULL, parts, 0))"),
        )
        max_parts = max(max_parts, stats["most_parts"] or 0)
        if not stats["to_refine"]:
            return Tiling(
                union_by_name(*finished_dfs, parts_df).drop(_REACH),
                limits,
                num_tasks,
                max_parts,
            )
        joined_df = join_left(
            parts_df,
            apply_join_hint(overloaded_df.drop("parts"), stats["tiles"]),
            tile_keys,
        )
        finished_dfs.append(joined_df.filter("finer IS NULL").drop("finer"))
        to_refine_df = joined_df.filter("finer IS NOT NULL").repartition(num_tasks)
        parts_df = split_shapes(to_refine_df, F.col("finer")).drop("finer")


def _find_overloaded_tiles(
    parts_df: DataFrame, tile_keys: Sequence[str], limits: TileLimits
) -> DataFrame:
    """Return tiles over a limit, with their ``parts`` count and a ``finer`` size if splittable."""
    min_size = F.col("tile_size") / limits.tiles_across
    refined_size = F.greatest(_estimate_tile_size(F.col(_REACH), F.floor), min_size)
    should_refine = (F.sum("vertices") > limits.vertices_per_tile) & (
        refined_size < F.col("tile_size")
    )
    return (
        parts_df.groupBy(*tile_keys)
        .agg(
            F.count("*").alias("parts"),
            F.when(should_refine, refined_size).alias("finer"),
        )
        .filter(f"finer IS NOT NULL OR parts > {limits.parts_per_lane}")
    )


def _split_into_initial_tiles(
    shapes: MeasuredShapes, num_tasks: int, limits: TileLimits
) -> DataFrame:
    """Split shapes into parts on a uniform tile grid."""
    size = 2 ** math.ceil(math.log2(limits.tile_size or shapes.tile_size))
    max_extent = size * limits.tiles_across
    if shapes.greatest_extent <= max_extent:
        return split_shapes(shapes.rows, F.lit(size))
    oversized_df = shapes.rows.filter(f"{_EXTENT_SQL} > {max_extent}")
    for level in range(
        int(math.log(shapes.greatest_extent / size, limits.tiles_across)), -1, -1
    ):
        oversized_df = split_shapes(
            oversized_df.repartition(num_tasks),
            F.lit(size * limits.tiles_across**level),
        )
    return split_shapes(
        shapes.rows.filter(f"{_EXTENT_SQL} <= {max_extent}"), F.lit(size)
    ).unionByName(oversized_df)


def copartition_into_tiles(
    left_df: DataFrame, right_df: DataFrame, limits: TileLimits
) -> tuple[Tiling, Tiling]:
    """Partition two sets of shapes into the same tiles."""
    combined = partition_into_tiles(
        union_tagged({True: left_df, False: right_df}, "_is_left"), limits
    )
    return (
        combined.select(*left_df.drop("geom").columns, where="_is_left"),
        combined.select(*right_df.drop("geom").columns, where="NOT _is_left"),
    )


def _estimate_tile_size(
    squared_lengths: Column, round_fn: Callable[[Column], Column] = F.ceil
) -> Column:
    """Build an aggregate for the power-of-two tile size that roughly doubles the vertex count.

    A w by h box splits into about (w / size + 1) * (h / size + 1) parts, and each extra part costs
    about as much as 24 vertices. Sums are used instead of medians to account for a few very large
    shapes. Each edge is replicated to every tile its bounding box overlaps, so tiles are also kept
    larger than the edges.
    """
    size = F.expr(
        """greatest(sqrt(24 * sum((max_x - min_x) * (max_y - min_y)) / sum(vertices)),
                    24 * sum((max_x - min_x) + (max_y - min_y)) / sum(vertices),
                    1D)"""
    )
    rms_edge_length = F.sqrt(F.sum(squared_lengths) / F.sum("vertices"))
    return F.pow(2.0, round_fn(F.log2(F.greatest(size, 4 * rms_edge_length))))


def split_shapes(shapes_df: DataFrame, size: Column) -> DataFrame:
    """Split shapes, or coarser parts, into parts on tiles of side length ``size``."""
    attributes = [
        name
        for name in shapes_df.columns
        if name not in (*PART_COLUMNS, _REACH, "geom")
    ]
    sized_df = shapes_df.withColumn("_size", size.cast("bigint"))
    return map_slices(
        sized_df, _split_slice, attributes, {**PART_COLUMNS, _REACH: "double"}
    )


def _split_slice(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list]]:
    size = rows["_size"].to_numpy()[:, None]
    boxes = get_bounding_boxes(rows)
    min_tile, max_tile = (
        np.floor(corner / size).astype(np.int64) for corner in np.hsplit(boxes, 2)
    )
    if "geom" in rows.column_names:
        rings = Rings.from_shapes(rows["geom"])
    else:
        # A part is only valid within its own tile, so exclude tiles just across the boundary.
        rings = Rings.unpack(rows["rings"])
        max_corner = (to_numeric_matrix(rows, TILE[1:]) + 1) * to_numeric_matrix(
            rows, TILE[:1]
        )
        max_tile = np.minimum(max_tile, max_corner // size - 1)
    for row_idx, tile, parts in bisect_into_tiles(
        rings, min_tile, max_tile, size[:, 0]
    ):
        mins = tile * size[row_idx]
        maxs = (tile + 1) * size[row_idx]
        parts = parts.thin_to(np.hstack([mins, maxs]))
        part_boxes = parts.boxes()
        mins = np.maximum(mins, part_boxes[:, :2])
        maxs = np.minimum(maxs, part_boxes[:, 2:])
        in_tile = np.flatnonzero((mins <= maxs).all(axis=1))
        row_idx = row_idx[in_tile]
        parts = parts.take(in_tile)
        tile_and_bounds = [
            size[row_idx, 0],
            *tile[in_tile].T,
            *mins[in_tile].T,
            *maxs[in_tile].T,
        ]
        squared_lengths = _squared_lengths_within(parts, mins[in_tile], maxs[in_tile])
        yield row_idx, [
            *tile_and_bounds,
            parts.points_per_shape(),
            parts.pack(),
            squared_lengths,
        ]


def _squared_lengths_within(
    parts: Rings, mins: np.ndarray, maxs: np.ndarray
) -> np.ndarray:
    owner = parts.point_owner()
    clipped_coords = (
        parts.points.view(float).reshape(-1, 2).clip(mins[owner], maxs[owner])
    )
    squared_lengths = ((clipped_coords[parts.following()] - clipped_coords) ** 2).sum(
        axis=1
    )
    return np.bincount(owner, squared_lengths, parts.count).astype(float)


def pair_parts(left: Tiling, right: Tiling) -> DataFrame:
    """Inner join two tilings by tile, returning arrays of the ``left`` and ``right`` parts.

    Skewed tiles produce one row per pair of salt buckets, which bounds the array sizes. Two parts
    that share a tile appear together in exactly one row. Each array element holds a part's bounds,
    ``vertices``, ``rings`` and ``attributes``.
    """
    left_df = left.parts
    right_df = right.parts
    join_keys = list(TILE)
    if (bucket_counts_df := left.lanes_by_tile()) is not None:
        left_df, right_df = _salt_and_replicate(
            left_df, right_df, bucket_counts_df, "left_lane"
        )
        join_keys.append("left_lane")
    if (bucket_counts_df := right.lanes_by_tile()) is not None:
        right_df, left_df = _salt_and_replicate(
            right_df, left_df, bucket_counts_df, "right_lane"
        )
        join_keys.append("right_lane")

    def aggregate_parts(
        parts_df: DataFrame, tiling: Tiling, output_col: str
    ) -> DataFrame:
        attributes = F.struct(*map(as_column, tiling.attributes())).alias("attributes")
        parts_list = F.collect_list(
            F.struct(*BOUNDS, "vertices", "rings", attributes)
        ).alias(output_col)
        return (
            parts_df.repartition(left.tasks, *join_keys)
            .groupBy(join_keys)
            .agg(parts_list)
        )

    joined_df = aggregate_parts(left_df, left, "left").join(
        aggregate_parts(right_df, right, "right").hint("merge"), join_keys
    )
    return joined_df.select("left", "right")


def part_salt() -> Column:
    """Return the salt for a part that has been joined to :meth:`Tiling.lanes_by_tile`.

    The hash includes the attributes, because any number of rows may share the same geometry.
    """
    return F.expr("pmod(xxhash64(*), coalesce(lanes, 1))")


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    bucket_counts_df: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side of a join and replicate the other side to every salt bucket."""
    all_salts = F.explode(F.expr("sequence(0, coalesce(lanes, 1) - 1)"))
    return (
        join_left(skewed_df, bucket_counts_df, TILE)
        .withColumn(salt_col, part_salt())
        .drop("lanes"),
        join_left(other_df, bucket_counts_df, TILE)
        .withColumn(salt_col, all_salts)
        .drop("lanes"),
    )


def _task_count(shapes: MeasuredShapes, limits: TileLimits) -> int:
    """Size tasks by vertex count, since geometry costs far more per byte than Spark assumes."""
    num_cores = shapes.rows.sparkSession.sparkContext.defaultParallelism
    max_useful_tasks = 1 + shapes.vertices // limits.vertices_per_tile
    return max(
        min(num_cores, max_useful_tasks),
        math.ceil(shapes.vertices / limits.vertices_per_task),
    )
