"""Build region outlines: one polygon per connected component, with no internal boundaries.

The region is first dissolved per tile, which removes the boundaries between its shapes locally.
This leaves single-polygon *pieces*, whose edges along a tile boundary are *seams*. A scan along
each grid line matches seams on opposite sides. Matched seams cancel out and link their pieces into
a connected component, or *part*. A task then receives the outer edges of one part, which is exactly
what its output row holds, and never a whole region.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.projections import WEB_MERCATOR, CoordinateSystem
from tallyward.functions.shapes import SHAPE_TYPE
from tallyward.operators.graph import connected_components
from tallyward.operators.spatial.batches import map_slices
from tallyward.operators.spatial.dissolve import dissolve_by_tile
from tallyward.operators.spatial.sweep import as_polygons
from tallyward.operators.spatial.tiling import DEFAULT_LIMITS, TILE, TileLimits
from tallyward.operators.spatial.tracing import trace_edges
from tallyward.runtime import broadcast_if_small, checkpoint, checkpoint_measured

# (fixed axis, varying axis) for vertical and horizontal tile boundaries.
_AXIS_PAIRS = (("x", "y"), ("y", "x"))


def outline_layer(
    layer: DataFrame,
    by: Sequence[str],
    plane: CoordinateSystem = WEB_MERCATOR,
    limits: TileLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return a layer with one polygon (shell and holes) per connected part of each group's region.

    Parts that touch only at points stay separate, as do holes. An island inside a hole is its own
    part. Boundaries are not simplified, but may gain vertices where they cross between tiles.
    """
    pieces, metrics = checkpoint_measured(
        dissolve_by_tile(layer, by, plane, limits)
        .select(F.struct(*by).alias("region"), *TILE, F.explode("geom").alias("rings"))
        .withColumn("piece", F.monotonically_increasing_id()),
        largest_tile=F.max("tile_size"),
    )
    edges_sql = "arrays_zip(slice(ring, 1, array_size(ring) - 1), slice(ring, 2, array_size(ring)))"
    edges = pieces.withColumn("ring", F.explode("rings")).selectExpr(
        "region", "piece", *TILE, f"inline({edges_sql}) AS (tail, head)"
    )
    seams = checkpoint(_find_tile_seams(edges, metrics["largest_tile"] or 1))
    components = connected_components(
        seams.select("before", "beyond").dropna().distinct()
    )

    is_seam = " OR ".join(
        f"({_on_tile_boundary_sql(axis)} AND tail.{axis} = head.{axis})"
        for axis, _ in _AXIS_PAIRS
    )
    outer_edges = (
        edges.filter(f"NOT ({is_seam})")
        .drop(*TILE)
        .unionByName(_unmatched_seam_edges(seams))
    )
    edges_by_component = (
        outer_edges.join(
            broadcast_if_small(components.toDF("piece", "part")), "piece", "left"
        )
        .groupBy("region", F.coalesce("part", "piece"))
        .agg(
            F.count("*").alias("vertices"),
            F.expr("collect_list((tail, head)) AS edges"),
        )
    )
    return (
        map_slices(edges_by_component, _trace_slice, ["region"], {"geom": SHAPE_TYPE})
        .withColumn("rings", F.explode("geom"))
        .select(
            "region.*", F.lit(plane.srid).alias("srid"), F.array("rings").alias("geom")
        )
    )


def _on_tile_boundary_sql(axis: str) -> str:
    """Build a SQL predicate for edges that start on their tile's lower or upper ``axis`` bound."""
    return f"tail.{axis} IN (tile_{axis} * tile_size, (tile_{axis} + 1) * tile_size)"


def _find_tile_seams(edges: DataFrame, block_size: int) -> DataFrame:
    """Split each grid ``line`` into intervals and find the adjacent piece on each side.

    An interval runs from ``low`` to ``high``, between the pieces ``before`` and ``beyond``. Each
    vertex on a line is an event that records which piece, if any, borders its side from there on.
    Lines are partitioned into blocks as long as the largest tile to keep window partitions small.
    """
    event_dfs = []
    for axis, scan_axis in _AXIS_PAIRS:
        lower_end = f"least(tail.{scan_axis}, head.{scan_axis})"
        vertex_event = f"(tail.{scan_axis} AS low, bigint(NULL) AS lined_by)"
        seam_event = f"IF(tail.{axis} = head.{axis}, ({lower_end} AS low, piece AS lined_by), NULL)"
        event_dfs.append(
            edges.filter(_on_tile_boundary_sql(axis)).selectExpr(
                "region",
                f"'{axis}' AS axis",
                f"bigint(tail.{axis}) AS line",
                f"floor(tile_{scan_axis} * tile_size / {block_size}) AS block",
                f"tail.{axis} = tile_{axis} * tile_size AS is_beyond",
                f"inline(array_compact(array({vertex_event}, {seam_event})))",
            )
        )
    window = Window.partitionBy("region", "axis", "line", "block").orderBy(
        "low", "lined_by"
    )
    pieces = [
        F.last(F.when(is_side, F.struct("lined_by")), True)
        .over(window)["lined_by"]
        .alias(name)
        for name, is_side in (
            ("before", ~F.col("is_beyond")),
            ("beyond", F.col("is_beyond")),
        )
    ]
    return (
        event_dfs[0]
        .union(event_dfs[1])
        .select(
            "region",
            "axis",
            "line",
            "low",
            F.lead("low").over(window).alias("high"),
            *pieces,
        )
        .filter("high > low AND coalesce(before, beyond) IS NOT NULL")
    )


def _unmatched_seam_edges(seams: DataFrame) -> DataFrame:
    """Convert seams with a piece on only one side into edges with that piece on their left."""

    def point_sql(position: str) -> str:
        return f"(IF(axis = 'x', line, {position}) AS x, IF(axis = 'x', {position}, line) AS y)"

    is_ascending = "(axis = 'x') = (beyond IS NULL)"
    return seams.filter("before IS NULL OR beyond IS NULL").selectExpr(
        "region",
        "coalesce(before, beyond) AS piece",
        f"{point_sql(f'IF({is_ascending}, low, high)')} AS tail",
        f"{point_sql(f'IF({is_ascending}, high, low)')} AS head",
    )


def _trace_slice(parts: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list]]:
    part_idx = pc.list_parent_indices(parts["edges"]).to_numpy()
    coordinates = [
        endpoint.flatten() for endpoint in parts["edges"].flatten().flatten()
    ]
    endpoints = np.stack([x.to_numpy() + 1j * y.to_numpy() for x, y in coordinates])
    yield np.arange(len(parts)), [
        as_polygons(trace_edges(part_idx, endpoints, len(parts))).to_shapes()
    ]
