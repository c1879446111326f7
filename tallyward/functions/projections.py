"""Spherical map projections as column expressions.

Formulas follow Snyder (1987), *Map Projections: A Working Manual*.
"""

import math
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.shapes import map_vertices

Point = tuple[Column, Column]


class CoordinateSystem(Protocol):
    """A coordinate system that converts to and from longitude and latitude in degrees."""

    srid: int
    planar: ClassVar[bool]

    def from_degrees(self, lon: Column, lat: Column) -> Point: ...

    def to_degrees(self, x: Column, y: Column) -> Point: ...


@dataclass(frozen=True)
class LonLat:
    """Longitude and latitude in degrees."""

    srid: int = 4326
    planar: ClassVar[bool] = False

    def from_degrees(self, lon: Column, lat: Column) -> Point:
        return lon, lat

    def to_degrees(self, x: Column, y: Column) -> Point:
        return x, y


@dataclass(frozen=True)
class WebMercator:
    """Web Mercator projection in metres. Inflates areas away from the equator."""

    srid: int = 3857
    radius: float = 6378137.0
    planar: ClassVar[bool] = True

    def from_degrees(self, lon: Column, lat: Column) -> Point:
        isometric_lat = F.ln(F.tan(math.pi / 4 + F.radians(lat) / 2))
        return self.radius * F.radians(lon), self.radius * isometric_lat

    def to_degrees(self, x: Column, y: Column) -> Point:
        return F.degrees(x / self.radius), F.degrees(F.atan(F.sinh(y / self.radius)))


@dataclass(frozen=True)
class AlbersEqualArea:
    """Albers equal-area conic projection in metres, defined by two standard parallels."""

    srid: int
    parallels: tuple[float, float]
    origin_lat: float
    origin_lon: float
    radius: float = 6371007.0
    planar: ClassVar[bool] = True

    def from_degrees(self, lon: Column, lat: Column) -> Point:
        n, c, rho0 = self._cone()
        delta_lon = lon - self.origin_lon
        theta = n * F.radians(delta_lon - 360 * F.rint(delta_lon / 360))
        rho = self.radius * F.sqrt(c - 2 * n * F.sin(F.radians(lat))) / n
        return rho * F.sin(theta), rho0 - rho * F.cos(theta)

    def to_degrees(self, x: Column, y: Column) -> Point:
        n, c, rho0 = self._cone()
        scaled_rho = F.hypot(x, rho0 - y) * n / self.radius
        lon = self.origin_lon + F.degrees(F.atan2(x * n, (rho0 - y) * n) / n)
        lat = F.degrees(F.asin((c - scaled_rho * scaled_rho) / (2 * n)))
        return lon - 360 * F.rint(lon / 360), lat

    def _cone(self) -> tuple[float, float, float]:
        """Return Snyder's n (cone constant), C and rho0 (distance from the apex to the origin)."""
        phi1, phi2 = (math.radians(parallel) for parallel in self.parallels)
        n = (math.sin(phi1) + math.sin(phi2)) / 2
        c = math.cos(phi1) ** 2 + 2 * n * math.sin(phi1)
        origin_term = 2 * n * math.sin(math.radians(self.origin_lat))
        return n, c, self.radius * math.sqrt(c - origin_term) / n


LON_LAT = LonLat()
WEB_MERCATOR = WebMercator()
KNOWN_SYSTEMS = (LON_LAT, WEB_MERCATOR)


def reproject(
    shape: Column, source: CoordinateSystem, target: CoordinateSystem
) -> Column:
    """Reproject each vertex of a shape. Edges stay straight and are not densified."""
    if source == target:
        return shape

    def reproject_vertex(vertex: Column) -> Column:
        x, y = target.from_degrees(*source.to_degrees(vertex["x"], vertex["y"]))
        return F.struct(x.alias("x"), y.alias("y"))

    return map_vertices(shape, reproject_vertex)
