"""Census tracts as a polygon layer, and their dissolve into zones.

Zones are the union of the tracts of one commune. The union is computed on boundary edges: in a
tiling each inner edge appears once in each direction and cancels, leaving the zone outline as a
set of directed edges, which is all the spatial joins need. Rings are stitched back only to write
the outline, one zone per group (a zone's group size is its outline's vertex count).
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonegap.functions.geometry import (
    WGS84,
    is_empty_polygon,
    lambert93_xy,
    polygon_area,
    polygon_from_geojson,
    polygon_vertex_count,
    project_polygon,
    LAMBERT93,
    with_srid,
)
from zonegap.functions.text import pad_code
from zonegap.operators.spatial import RegionLayer, dissolve_edges, polygon_edges, region_moments

ZONE_KEY = "arrondissement_code"
ZONE_NAME = "arrondissement_name"
DEFAULT_PREFIX = "75"


def default_zone_codes(n: int = 20) -> list[str]:
    return [f"{i:02d}" for i in range(1, n + 1)]


def tract_layer(tracts: DataFrame) -> DataFrame:
    """Parse tract outlines (GeoJSON text) into a multi-part polygon column in WGS84."""
    out = tracts.select(
        "code_iris", "code_insee", "nom_commune", "nom_iris", "type_iris",
        polygon_from_geojson(F.col("geometry")).alias("geometry"),
    )
    return with_srid(out, "geometry", WGS84)


def tract_measures(layer: DataFrame) -> DataFrame:
    """Parts, vertices and Lambert-93 area (holes subtracted) of each tract."""
    projected = project_polygon(F.col("geometry"), LAMBERT93, WGS84)
    return layer.select(
        "code_iris", "code_insee", "nom_commune",
        F.size("geometry").cast("int").alias("n_parts"),
        polygon_vertex_count(F.col("geometry")).cast("int").alias("n_vertices"),
        polygon_area(projected).alias("area_m2"),
    )


def zone_tracts(layer: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Tracts of the zone set: code_insee (padded to 5) starts with the prefix; adds the zone code."""
    insee = pad_code(F.col("code_insee"), 5)
    return (
        layer.withColumn("code_insee", insee)
        .where(F.col("code_insee").startswith(prefix))
        .withColumn(ZONE_KEY, F.right(F.col("code_insee"), F.lit(2)))
    )


def zone_violations(layer: DataFrame, prefix: str = DEFAULT_PREFIX, expected: list[str] | None = None) -> DataFrame:
    """Every violation of the expected zone set as (kind, arrondissement_code); empty when valid."""
    expected = expected if expected is not None else default_zone_codes()
    spark = layer.sparkSession
    tracts = zone_tracts(layer, prefix)
    groups = tracts.groupBy(ZONE_KEY, "code_insee", "nom_commune").agg(
        F.max(is_empty_polygon(F.col("geometry")).cast("int")).alias("empty")
    )
    codes = groups.groupBy(ZONE_KEY).agg(F.count(F.lit(1)).alias("n_groups"), F.max("empty").alias("empty"))
    exp = spark.range(1).select(F.explode(F.lit(expected).cast("array<string>")).alias(ZONE_KEY))  # needs no Python workers
    missing = exp.join(codes, ZONE_KEY, "left_anti").select(F.lit("missing").alias("kind"), ZONE_KEY)
    unexpected = codes.join(exp, ZONE_KEY, "left_anti").select(F.lit("unexpected").alias("kind"), ZONE_KEY)
    repeated = codes.where(F.col("n_groups") > 1).select(F.lit("repeated").alias("kind"), ZONE_KEY)
    empty = codes.where(F.col("empty") == 1).select(F.lit("empty_geometry").alias("kind"), ZONE_KEY)
    return missing.unionByName(unexpected).unionByName(repeated).unionByName(empty)


class ZoneSetError(ValueError):
    """The zone set does not match the expected codes, or a zone has no geometry."""


def validate_zones(layer: DataFrame, prefix: str = DEFAULT_PREFIX, expected: list[str] | None = None) -> None:
    bad = zone_violations(layer, prefix, expected)
    rows = bad.orderBy("kind", ZONE_KEY).limit(50).collect()
    if rows:
        listed = ", ".join(f"{r['kind']}:{r[ZONE_KEY]}" for r in rows)
        raise ZoneSetError(f"invalid zone set: {listed}")


def zone_edges(layer: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Dissolved zone outlines as directed edges keyed by zone code (interior on the left)."""
    tracts = zone_tracts(layer, prefix).where(~is_empty_polygon(F.col("geometry")))
    return dissolve_edges(polygon_edges(tracts, ZONE_KEY, "geometry"))


def _stitch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Stitch one zone's directed boundary edges into rings and nest holes in shells."""
    key = pdf["k"].iloc[0]
    out_edges: dict[tuple, list] = {}
    for ax, ay, bx, by in zip(pdf["ax"], pdf["ay"], pdf["bx"], pdf["by"]):
        out_edges.setdefault((ax, ay), []).append((bx, by))
    rings = []
    while out_edges:
        start = next(iter(out_edges))
        ring, cur = [start], start
        while True:
            nxt = out_edges.get(cur)
            if not nxt:
                break
            nb = nxt.pop()
            if not nxt:
                del out_edges[cur]
            ring.append(nb)
            cur = nb
            if cur == start:
                break
        if len(ring) >= 4 and ring[0] == ring[-1]:
            rings.append(np.array(ring))

    def signed(r):
        x, y = r[:, 0] - r[0, 0], r[:, 1] - r[0, 1]
        return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1])) / 2

    def inside(pt, r):
        x, y = r[:, 0], r[:, 1]
        c = ((y[:-1] > pt[1]) != (y[1:] > pt[1])) & (
            pt[0] < (x[1:] - x[:-1]) * (pt[1] - y[:-1]) / np.where(y[1:] == y[:-1], 1, y[1:] - y[:-1]) + x[:-1]
        )
        return bool(np.sum(c) % 2)

    shells = [r for r in rings if signed(r) > 0]
    holes = [r for r in rings if signed(r) <= 0]
    parts = [[s] for s in sorted(shells, key=signed)]
    for h in holes:
        for part in parts:
            if inside(h[0], part[0]) or inside(h[len(h) // 2], part[0]):
                part.append(h)
                break
    coords = [[[[float(x), float(y)] for x, y in ring] for ring in part] for part in parts]
    text = json.dumps({"type": "MultiPolygon", "coordinates": coords})
    return pd.DataFrame({"k": [key], "geojson": [text]})


def stitch_outlines(edges: DataFrame) -> DataFrame:
    """(k, geometry) polygons rebuilt from directed boundary edges, one group per region."""
    rings = edges.groupBy("k").applyInPandas(_stitch, "k string, geojson string")
    return with_srid(
        rings.select("k", polygon_from_geojson(F.col("geojson")).alias("geometry")), "geometry", WGS84
    )


def edges_area_m2(edges: DataFrame) -> DataFrame:
    """(k, area_m2): Lambert-93 area enclosed by each region's directed edges."""
    ax, ay = lambert93_xy(F.col("ax"), F.col("ay"))
    bx, by = lambert93_xy(F.col("bx"), F.col("by"))
    proj = edges.select("k", ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"))
    # Lambert-93 false origin as shoelace origin keeps the products small for the area it covers.
    mom = region_moments(proj, 700000.0, 6600000.0)
    return mom.select("k", (F.col("a2") / 2).alias("area_m2"))


def build_zones(layer: DataFrame, prefix: str = DEFAULT_PREFIX, expected: list[str] | None = None,
                validate: bool = True, with_outline: bool = True, edges: DataFrame | None = None) -> DataFrame:
    """Zones dissolved from tracts: code, name, code_insee, n_tracts, area_m2 (and outline geometry).

    Fails (before anything is written) when a code is missing, unexpected or repeated, or a zone
    geometry is null or empty. ``edges`` may pass the dissolved outlines when they are already built.
    """
    if validate:
        validate_zones(layer, prefix, expected)
    tracts = zone_tracts(layer, prefix)
    attrs = tracts.groupBy(ZONE_KEY).agg(
        F.first("nom_commune").alias(ZONE_NAME),
        F.first("code_insee").alias("code_insee"),
        F.count(F.lit(1)).alias("n_tracts"),
    )
    edges = edges if edges is not None else zone_edges(layer, prefix).persist()
    area = edges_area_m2(edges).withColumnRenamed("k", ZONE_KEY)
    zones = attrs.join(area, ZONE_KEY, "left")
    if with_outline:
        outline = stitch_outlines(edges).withColumnRenamed("k", ZONE_KEY)
        zones = zones.join(outline, ZONE_KEY, "left")
        zones = with_srid(zones, "geometry", WGS84)
    return zones


def zone_region_layer(layer: DataFrame, prefix: str = DEFAULT_PREFIX, **kw) -> RegionLayer:
    """Region layer of the dissolved zones, for spatial joins."""
    return RegionLayer(zone_edges(layer, prefix).persist(), **kw)


def tract_region_layer(layer: DataFrame, prefix: str = DEFAULT_PREFIX, **kw) -> RegionLayer:
    """Region layer of the individual tracts, keyed by code_iris."""
    tracts = zone_tracts(layer, prefix).where(~is_empty_polygon(F.col("geometry")))
    return RegionLayer(polygon_edges(tracts, "code_iris", "geometry").persist(), **kw)


def centroids(edges: DataFrame, with_total: bool = True) -> DataFrame:
    """Area-weighted centroid (in the edges' plane) of each region, plus a NULL-keyed row for their union."""
    # Moments are taken about the lowest corner of the layer, so the products keep their digits.
    corner = edges.agg(F.min(F.least("ax", "bx")), F.min(F.least("ay", "by"))).first()
    ox, oy = (float(corner[0] or 0.0), float(corner[1] or 0.0))
    mom = region_moments(edges, ox, oy).persist()
    per = mom.select(
        "k",
        (F.lit(ox) + F.col("mx") / (3 * F.col("a2"))).alias("cx"),
        (F.lit(oy) + F.col("my") / (3 * F.col("a2"))).alias("cy"),
    )
    if not with_total:
        return per
    total = mom.agg(
        F.lit(None).cast("string").alias("k"),
        (F.lit(ox) + F.sum("mx") / (3 * F.sum("a2"))).alias("cx"),
        (F.lit(oy) + F.sum("my") / (3 * F.sum("a2"))).alias("cy"),
    )
    return per.unionByName(total)
