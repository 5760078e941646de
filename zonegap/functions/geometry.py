"""Geometry as nested Spark columns, and the column expressions that work on it.

Geometry is held in plain Spark types so that built-in expressions can read it:

* point   = struct<x double, y double>          (x = longitude / easting, y = latitude / northing)
* line    = array<point>
* polygon = array<array<array<point>>>          parts, then rings (shell first), then closed vertex lists

Every helper here returns a ``Column``; nothing is evaluated on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

WGS84 = 4326
LAMBERT93 = 2154

# Lambert-93 (EPSG:2154): Lambert conformal conic on the GRS80 ellipsoid, standard parallels 44N and
# 49N, origin 3E 46.5N mapped to false easting 700000 m and false northing 6600000 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
L93_LAT1 = 44.0
L93_LAT2 = 49.0
L93_LAT0 = 46.5
L93_LON0 = 3.0
L93_X0 = 700000.0
L93_Y0 = 6600000.0


def _lcc_constants() -> tuple[float, float, float, float]:
    """Return (e, n, C, Ys) of the Lambert-93 cone, derived from the parameters above."""
    f = 1.0 / GRS80_INV_F
    e = math.sqrt(2 * f - f * f)

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi: float) -> float:
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (L93_LAT1, L93_LAT2, L93_LAT0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    c = GRS80_A * m(p1) / (n * t(p1) ** n)
    ys = L93_Y0 + c * t(p0) ** n
    return e, n, c, ys


L93_E, L93_N, L93_C, L93_YS = _lcc_constants()


def lambert93_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Forward Lambert-93 projection of degree columns; returns (easting, northing) in metres."""
    phi = F.radians(lat)
    es = F.lit(L93_E) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(L93_E / 2))
    r = F.lit(L93_C) * F.pow(t, F.lit(L93_N))
    theta = F.lit(L93_N) * F.radians(lon - F.lit(L93_LON0))
    return F.lit(L93_X0) + r * F.sin(theta), F.lit(L93_YS) - r * F.cos(theta)


def lambert93_inverse_xy(x: Column, y: Column, iterations: int = 8) -> tuple[Column, Column]:
    """Inverse Lambert-93 projection; returns (longitude, latitude) in degrees.

    Latitude is found by fixed-point iteration on the isometric latitude, run inside one
    ``aggregate`` so the expression does not grow with the number of steps.
    """
    dx = x - F.lit(L93_X0)
    dy = F.lit(L93_YS) - y
    r = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    t = F.pow(r / F.lit(L93_C), F.lit(1.0 / L93_N))
    lon = F.degrees(theta / F.lit(L93_N)) + F.lit(L93_LON0)
    start = F.lit(math.pi / 2) - 2 * F.atan(t)

    def step(phi: Column, _i: Column) -> Column:
        es = F.lit(L93_E) * F.sin(phi)
        return F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(L93_E / 2)))

    phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)
    return lon, F.degrees(phi)


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def project_point(p: Column, to_srid: int, from_srid: int) -> Column:
    """Project one point column between WGS84 and Lambert-93; the same system is a no-op."""
    if from_srid == to_srid:
        return p
    if (from_srid, to_srid) == (WGS84, LAMBERT93):
        x, y = lambert93_xy(p["x"], p["y"])
    elif (from_srid, to_srid) == (LAMBERT93, WGS84):
        x, y = lambert93_inverse_xy(p["x"], p["y"])
    else:
        raise ValueError(f"unsupported projection {from_srid} -> {to_srid}")
    return F.struct(x.alias("x"), y.alias("y"))


def project_line(line: Column, to_srid: int, from_srid: int) -> Column:
    if from_srid == to_srid:
        return line
    return F.transform(line, lambda p: project_point(p, to_srid, from_srid))


def project_polygon(poly: Column, to_srid: int, from_srid: int) -> Column:
    if from_srid == to_srid:
        return poly
    return F.transform(
        poly, lambda part: F.transform(part, lambda ring: project_line(ring, to_srid, from_srid))
    )


def line_from_latlon(geometry: Column) -> Column:
    """Vertex list of ``struct<lat, lon>`` to a line of (lon, lat) points."""
    return F.transform(geometry, lambda v: point(v["lon"], v["lat"]))


def _coords_to_ring(ring: Column) -> Column:
    return F.transform(ring, lambda c: point(F.get(c, 0), F.get(c, 1)))


def polygon_from_geojson(text: Column) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon text into a polygon column (Polygon becomes one part).

    Other geometry types, malformed text and NULL give NULL.
    """
    head = F.from_json(text, "struct<type:string, coordinates:string>")
    coords = head["coordinates"]
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    as_multi = F.transform(multi, lambda part: F.transform(part, _coords_to_ring))
    as_single = F.array(F.transform(poly, _coords_to_ring))
    return (
        F.when(head["type"] == "Polygon", F.when(poly.isNotNull(), as_single))
        .when(head["type"] == "MultiPolygon", as_multi)
        .cast(POLYGON)
    )


def drop_empty_rings(poly: Column) -> Column:
    """Remove rings with fewer than 4 vertices and parts whose shell is gone."""
    rings = F.transform(poly, lambda part: F.filter(part, lambda ring: F.size(ring) >= 4))
    return F.filter(rings, lambda part: F.size(part) > 0)


def is_empty_polygon(poly: Column) -> Column:
    return poly.isNull() | (F.size(drop_empty_rings(poly)) == 0)


def ring_cross_sum(ring: Column, ox: Column | float = 0.0, oy: Column | float = 0.0) -> Column:
    """Twice the signed area of a closed ring (shoelace), relative to origin (ox, oy)."""
    ox = F.lit(ox) if not isinstance(ox, Column) else ox
    oy = F.lit(oy) if not isinstance(oy, Column) else oy
    idx = F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0)))
    return F.aggregate(
        F.filter(idx, lambda i: i < F.size(ring) - 1),
        F.lit(0.0),
        lambda acc, i: acc
        + (ring[i]["x"] - ox) * (ring[i + 1]["y"] - oy)
        - (ring[i + 1]["x"] - ox) * (ring[i]["y"] - oy),
    )


def polygon_area(poly: Column) -> Column:
    """Planar area of a polygon column: shells minus holes, parts added; ring direction is ignored."""
    def ring_area(ring: Column) -> Column:
        ox, oy = ring[0]["x"], ring[0]["y"]
        return F.abs(ring_cross_sum(ring, ox, oy)) / 2

    def part_area(part: Column) -> Column:
        return F.aggregate(
            F.transform(part, lambda ring, j: F.when(j == 0, ring_area(ring)).otherwise(-ring_area(ring))),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )

    return F.aggregate(F.transform(poly, part_area), F.lit(0.0), lambda acc, v: acc + v)


def line_length(line: Column) -> Column:
    """Sum of straight segment lengths over consecutive vertices, as stored."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(line) - 1, F.lit(1)))
    return F.aggregate(
        F.filter(idx, lambda i: i < F.size(line)),
        F.lit(0.0),
        lambda acc, i: acc + F.hypot(line[i]["x"] - line[i - 1]["x"], line[i]["y"] - line[i - 1]["y"]),
    )


def oriented_polygon(poly: Column) -> Column:
    """Orient shells anticlockwise and holes clockwise, so the interior is always on the left."""

    def orient(ring: Column, j: Column) -> Column:
        s = ring_cross_sum(ring, ring[0]["x"], ring[0]["y"])
        flip = F.when(j == 0, s < 0).otherwise(s > 0)
        return F.when(flip, F.reverse(ring)).otherwise(ring)

    return F.transform(poly, lambda part: F.transform(part, orient))


def polygon_vertex_count(poly: Column) -> Column:
    """Vertices over all rings, each closing vertex counted once."""
    return F.aggregate(
        F.flatten(F.transform(poly, lambda part: F.transform(part, lambda r: F.size(r) - 1))),
        F.lit(0),
        lambda acc, v: acc + v,
    )


def polygon_to_geojson(poly: Column) -> Column:
    """MultiPolygon GeoJSON geometry struct for ``to_json``."""
    coords = F.transform(
        poly,
        lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))),
    )
    return F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))


def srid_metadata(srid: int) -> dict:
    return {"srid": srid}


def with_srid(df, column: str, srid: int):
    """Record a layer's reference system in its geometry column's metadata."""
    return df.withMetadata(column, {"srid": srid})


def layer_srid(df, column: str) -> int:
    """Reference system of a geometry column; a layer without one raises."""
    meta = df.schema[column].metadata or {}
    if "srid" not in meta:
        raise ValueError(f"geometry column {column!r} has no reference system")
    return int(meta["srid"])


def reproject_layer(df, column: str, to_srid: int):
    """Project every vertex of a layer's polygon or line column; projecting to its own system is a no-op."""
    src = layer_srid(df, column)
    if src == to_srid:
        return df
    dtype = df.schema[column].dataType
    if dtype == POLYGON:
        expr = project_polygon(F.col(column), to_srid, src)
    elif dtype == LINE:
        expr = project_line(F.col(column), to_srid, src)
    elif dtype == POINT:
        expr = project_point(F.col(column), to_srid, src)
    else:
        raise TypeError(f"column {column!r} is not a geometry column")
    return with_srid(df.withColumn(column, expr), column, to_srid)
