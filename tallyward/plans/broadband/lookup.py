"""Look up the districts containing each feature's centre, using a pandas function per chunk."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.projections import WEB_MERCATOR
from tallyward.functions.shapes import BOUNDS
from tallyward.operators.chunks import apply_partitions
from tallyward.operators.spatial.layers import (
    distinct_shapes,
    reproject_layer,
    filter_usable_features,
    with_bounds,
)
from tallyward.operators.spatial.rings import Rings
from tallyward.operators.spatial.sweep import contains
from tallyward.operators.spatial.tiling import MeasuredShapes, split_shapes
from tallyward.runtime import spread

LOOKUP_SCHEMA = "feature_id bigint, center_x double, center_y double, district_count int, cd_code string"
FEATURES_PER_CHUNK = 2000

# Chunks cover a larger area than overlay tiles to amortize the fixed cost of each pandas call.
TILES_PER_CHUNK_SIDE = 8


def locate_features(
    coverage: DataFrame,
    districts: DataFrame,
    features_per_chunk: int = FEATURES_PER_CHUNK,
) -> DataFrame:
    """Find each usable feature's bounding box centre and the districts that contain it.

    Each chunk holds features from one tile and receives only the district geometry in that tile as
    side input, so both layers can be large.
    """
    shapes = distinct_shapes(districts, WEB_MERCATOR, "shape", ["cd_code"]).drop(
        "shape"
    )
    measured_shapes = MeasuredShapes.of(shapes)
    tile_size = measured_shapes.tile_size * TILES_PER_CHUNK_SIDE
    feature_bounds = (
        spread(
            filter_usable_features(coverage, WEB_MERCATOR).select(
                "feature_id", "srid", "geom"
            )
        )
        .transform(reproject_layer, WEB_MERCATOR)
        .transform(with_bounds)
        .selectExpr(
            "feature_id",
            *BOUNDS,
            f"floor((min_x + max_x) / 2 / {tile_size}) AS tile_x",
            f"floor((min_y + max_y) / 2 / {tile_size}) AS tile_y",
        )
    )
    return apply_partitions(
        feature_bounds,
        place_centers,
        LOOKUP_SCHEMA,
        side=split_shapes(measured_shapes.rows, F.lit(tile_size)),
        on=["tile_x", "tile_y"],
        rows_per_chunk=features_per_chunk,
    )


def place_centers(features: pd.DataFrame, districts: pd.DataFrame) -> pd.DataFrame:
    """Return each feature's centre, with the count and minimum of the matching district codes."""
    x = ((features["min_x"] + features["max_x"]) / 2).to_numpy()
    y = ((features["min_y"] + features["max_y"]) / 2).to_numpy()
    shapes = Rings.unpack(pa.array(districts["rings"], pa.list_(pa.binary())))
    counts = np.zeros(len(features), int)
    min_codes = np.full(len(features), None)
    # Sort descending so rows with the same code are adjacent and the last match is the lowest code.
    sorted_districts = districts.reset_index(drop=True).sort_values(
        "cd_code", ascending=False
    )
    for row in sorted_districts.itertuples():
        in_bbox = (
            (row.min_x <= x) & (x <= row.max_x) & (row.min_y <= y) & (y <= row.max_y)
        )
        idx = np.flatnonzero(in_bbox & (min_codes != row.cd_code))
        matches = idx[
            contains(shapes.take(np.full(len(idx), row.Index)), x[idx] + 1j * y[idx])
        ]
        counts[matches] += 1
        min_codes[matches] = row.cd_code
    return features[["feature_id"]].assign(
        center_x=x, center_y=y, district_count=counts, cd_code=min_codes
    )
