"""A static layer that is reused in overlays with successive batches of features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.projections import WEB_MERCATOR, CoordinateSystem
from tallyward.operators.spatial.layers import (
    explode_to_grid_cells,
    reproject_layer,
    filter_usable_features,
)
from tallyward.operators.spatial.tiling import MeasuredShapes
from tallyward.runtime import broadcast_if_small

# Skip the prefilter for batches above this fraction of the layer's row count: most rows match.
SMALL_BATCH_SHARE = 0.1


class FixedLayer:
    """A layer that is reprojected and checkpointed once, then prefiltered for each batch."""

    def __init__(self, layer: DataFrame, plane: CoordinateSystem = WEB_MERCATOR):
        self._plane = plane
        self._shapes = self._measured(
            layer.withColumn("_row", F.monotonically_increasing_id())
        )
        self._columns = layer.columns

    def near(self, features: DataFrame) -> DataFrame:
        """Return a superset of the layer rows that intersect any of the ``features``.

        If the batch is small relative to the layer, only rows whose bounding box shares a grid
        cell with a feature's bounding box are returned. This avoids tiling and shuffling the rest.
        """
        candidates = self._shapes.rows
        if features.count() < SMALL_BATCH_SHARE * self._shapes.count:
            batch = self._measured(features.select("srid", "geom"))
            cell_size = max(self._shapes.tile_size, batch.tile_size)
            batch_cells = broadcast_if_small(
                explode_to_grid_cells(batch.rows, cell_size).distinct()
            )
            matches = explode_to_grid_cells(candidates, cell_size, "_row").join(
                batch_cells, batch_cells.columns, "left_semi"
            )
            candidates = candidates.join(
                broadcast_if_small(matches.select("_row").distinct()), "_row"
            )
        return candidates.select(*self._columns)

    def _measured(self, layer: DataFrame) -> MeasuredShapes:
        return MeasuredShapes.of(
            reproject_layer(filter_usable_features(layer, self._plane), self._plane)
        )
