"""Read and write polygon layers in splittable text formats: line-delimited GeoJSON and WKT in CSV.

A loaded layer has its attribute columns plus ``srid`` and ``geom``. Coordinates round-trip exactly.
Convert shapefiles and geodatabases once before loading, for example with
``ogr2ogr -f GeoJSONSeq``.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import in_set
from tallyward.functions.projections import KNOWN_SYSTEMS
from tallyward.functions.shapes import (
    SHAPE_TYPE,
    bounds,
    has_shape,
    map_vertices,
    vertex_count,
)
from tallyward.sources.csv import read_csv_table, schema_ddl, write_csv_table
from tallyward.sources.tables import conform_to_schema

LayerFormat = Literal["geojson", "wkt", "parquet"]
LAYER_COLUMN = "layer_name"

# Polygons and multi-polygons nest to different depths, so coordinates are first read as a string.
_GEOMETRY_TYPE = "struct<type string, coordinates string>"
_POSITIONS_TYPE = "array<array<array<array<double>>>>"


def read_polygon_layer(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: LayerFormat,
    attributes: Mapping[str, str],
    layer: str | None = None,
    srid: int | None = None,
    **options: str,
) -> DataFrame:
    """Load polygons with the declared ``attributes``. A malformed geometry fails the job.

    ``layer`` filters features by ``layer_name``. ``srid`` sets the coordinate reference system for
    files without a per-feature SRID. ``options`` are passed to the Spark reader.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    column_types = dict(attributes) if srid else {**attributes, "srid": "int"}
    if file_format == "geojson":
        schema = (
            f"properties struct<{schema_ddl(column_types)}>, geometry {_GEOMETRY_TYPE}"
        )
        features_df = spark.read.options(mode="FAILFAST", **options).json(paths, schema)
        geometry = _from_positions(
            F.col("geometry.type"), F.col("geometry.coordinates")
        )
        df = features_df.select("properties.*", geometry.alias("geom"))
    elif file_format == "wkt":
        csv_df = read_csv_table(
            spark, paths, {**column_types, "wkt": "string"}, **options
        )
        df = csv_df.withColumn("geom", from_wkt(F.col("wkt"))).drop("wkt")
    elif file_format == "parquet":
        parquet_df = spark.read.options(**options).parquet(*paths)
        df = conform_to_schema(
            parquet_df, {**column_types, "geom": SHAPE_TYPE}, "the layer"
        )
    else:
        raise ValueError(f"unknown layer format {file_format!r}")
    if srid:
        df = df.select(*attributes, F.lit(srid).alias("srid"), "geom")
    return df if layer is None else filter_by_layer(df, layer)


def write_polygon_layer(df: DataFrame, path: str, file_format: LayerFormat) -> None:
    """Write a layer to a new folder, in a format that :func:`read_polygon_layer` can read."""
    attributes = [name for name in df.columns if name != "geom"]
    if file_format == "geojson":
        geometry = F.struct(
            F.lit("MultiPolygon").alias("type"),
            map_vertices(F.col("geom"), lambda pt: F.array(pt["x"], pt["y"])).alias(
                "coordinates"
            ),
        )
        df.select(
            F.lit("Feature").alias("type"),
            F.struct(*attributes).alias("properties"),
            F.when(F.col("geom").isNotNull(), geometry).alias("geometry"),
        ).write.json(path, ignoreNullFields=False)
    elif file_format == "wkt":
        write_csv_table(
            df.select(*attributes, to_wkt(F.col("geom")).alias("wkt")), path
        )
    elif file_format == "parquet":
        df.write.parquet(path)
    else:
        raise ValueError(f"unknown layer format {file_format!r}")


def filter_by_layer(df: DataFrame, name: str) -> DataFrame:
    """Return the features that belong to the named layer."""
    return df.filter(F.col(LAYER_COLUMN) == name)


def shape_status() -> Column:
    """Return ``ok`` if spatial jobs can use the feature, else ``no_shape`` or ``unknown_crs``."""
    has_crs = in_set("srid", [crs.srid for crs in KNOWN_SYSTEMS])
    return (
        F.when(~has_shape("geom"), "no_shape")
        .when(~has_crs, "unknown_crs")
        .otherwise("ok")
    )


def describe_shapes(df: DataFrame) -> DataFrame:
    """Replace each geometry with its status, part counts and bounding box, to validate a load."""
    counts = {
        "polygon_count": F.array_size("geom"),
        "ring_count": F.array_size(F.flatten("geom")),
        "vertex_count": vertex_count("geom"),
    }
    sizes = {
        name: F.when(has_shape("geom"), count).otherwise(0)
        for name, count in counts.items()
    }
    summary_df = df.withColumns(
        {"shape_status": shape_status(), **sizes, **bounds("geom")}
    )
    return summary_df.drop("geom")


def to_wkt(geometry: Column) -> Column:
    """Serialize a geometry as a WKT ``MULTIPOLYGON``."""

    def format_list(items: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(items, ", "), F.lit(")"))

    points = map_vertices(geometry, lambda pt: F.concat_ws(" ", pt["x"], pt["y"]))
    polygons = F.transform(
        points, lambda rings: format_list(F.transform(rings, format_list))
    )
    body = F.when(F.array_size(geometry) == 0, "EMPTY").otherwise(format_list(polygons))
    return F.concat(F.lit("MULTIPOLYGON "), body)


def from_wkt(wkt: Column) -> Column:
    """Parse a WKT ``POLYGON`` or ``MULTIPOLYGON`` into a geometry. Blank input returns null."""
    geom_type = F.regexp_extract(wkt, r"\A\s*([A-Za-z]*)", 1)
    body = F.regexp_replace(wkt, r"(?i)\A\s*[a-z]+(\s+(zm|z|m)\b)?", "")
    # WKT coordinates differ from GeoJSON positions only in their delimiters.
    body = F.regexp_replace(body, "(?i)EMPTY", "()")
    body = F.regexp_replace(body, r"([^\s(),]++)\s++([^\s(),]++)[^(),]*+", "($1,$2)")
    return F.when(
        F.trim(wkt) != "", _from_positions(geom_type, F.translate(body, "()", "[]"))
    )


def _from_positions(geom_type: Column, positions: Column) -> Column:
    """Build a geometry from its type name and a JSON string of nested [x, y] positions."""
    multipolygon_json = (
        F.when(F.upper(geom_type) == "MULTIPOLYGON", positions)
        .when(
            F.upper(geom_type) == "POLYGON", F.concat(F.lit("["), positions, F.lit("]"))
        )
        .when(
            geom_type.isNotNull(),
            F.raise_error(F.concat(F.lit("not a polygon: "), geom_type)),
        )
    )
    parsed = F.from_json(multipolygon_json, _POSITIONS_TYPE, {"mode": "FAILFAST"})
    return map_vertices(parsed, lambda pt: F.struct(pt[0].alias("x"), pt[1].alias("y")))
