"""Joins, overlays and unions of polygon layers: DataFrames with ``srid`` and ``geom`` columns.

Every operator uses a partition-based spatial merge join (Patel and DeWitt 1996):

1. Identical geometries are deduplicated on the map side, then reprojected (``layers``).
2. Geometries are clipped to square tiles, which are smaller where the data is dense (``tiling``).
3. Spark joins or groups the parts by tile, and subdivides tiles that still have too many parts.
4. Within a tile, vectorised operations find and measure the intersecting parts (``sweep``).
5. Spark aggregates the per-tile results (``overlay``, ``dissolve``) or merges them (``outlines``).

No layer is broadcast, and no large geometry is replicated for every geometry it intersects.
"""

from tallyward.operators.spatial.dissolve import (
    adjacent_regions,
    covered_regions,
    dissolve_layer,
)
from tallyward.operators.spatial.fixed import FixedLayer
from tallyward.operators.spatial.layers import reproject_layer, with_area, with_bounds
from tallyward.operators.spatial.outlines import outline_layer
from tallyward.operators.spatial.overlay import (
    area_weighted_mean,
    overlay_layers,
    sampled_area_weighted_mean,
    spatial_join,
    zone_overlaps,
)

__all__ = [
    "FixedLayer",
    "adjacent_regions",
    "area_weighted_mean",
    "covered_regions",
    "dissolve_layer",
    "outline_layer",
    "overlay_layers",
    "reproject_layer",
    "sampled_area_weighted_mean",
    "spatial_join",
    "with_area",
    "with_bounds",
    "zone_overlaps",
]
