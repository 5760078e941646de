"""Planar predicates over arrays of region edges, written as higher-order column expressions.

A region is any set of non-overlapping polygons with a string key (zones, tracts). Its boundary is
held as directed edges ``struct<k, ax, ay, bx, by>`` with the interior on the left. A row that needs
a spatial test carries the array of edges near it (see ``zonegap.operators.spatial``), so each test
is an expression over that row: no join fan-out and no shuffle.

Intermediate arrays are materialized as columns in successive projections, so that an array used
several times (or inside a lambda) is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("ax", T.DoubleType()),
        T.StructField("ay", T.DoubleType()),
        T.StructField("bx", T.DoubleType()),
        T.StructField("by", T.DoubleType()),
    ]
)
EDGES = T.ArrayType(EDGE)


def orient(e: Column, px: Column, py: Column) -> Column:
    """Cross product (b - a) x (p - a): positive when p is left of the directed edge."""
    return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])


def on_edge(e: Column, px: Column, py: Column) -> Column:
    return (
        (orient(e, px, py) == 0)
        & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
        & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
    )


def ray_crosses(e: Column, px: Column, py: Column) -> Column:
    """Whether the ray from p towards +x crosses the edge, with the half-open rule on y."""
    o = orient(e, px, py)
    return ((e["ay"] > py) != (e["by"] > py)) & F.when(e["by"] > e["ay"], o > 0).otherwise(o < 0)


def _edges(c: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(EDGES))


def with_strict_region(df: DataFrame, px: str, py: str, edges: str, out: str) -> DataFrame:
    """Add ``out``: key of the region whose interior strictly contains (px, py), else NULL.

    Crossings are counted per region (odd means inside, which handles holes and multiple parts).
    A point on any boundary edge belongs to no region, since regions do not overlap.
    """
    x, y = F.col(px), F.col(py)
    step = df.withColumn("_on", F.exists(_edges(edges), lambda e: on_edge(e, x, y))).withColumn(
        "_ks", F.transform(F.filter(_edges(edges), lambda e: ray_crosses(e, x, y)), lambda e: e["k"])
    )
    ks = F.col("_ks")
    odd = F.filter(F.array_distinct(ks), lambda k: F.size(F.filter(ks, lambda j: j == k)) % 2 == 1)
    inside = F.when(~F.col("_on") & x.isNotNull() & y.isNotNull(), F.get(odd, 0))
    return step.withColumn(out, inside).drop("_on", "_ks")


def _edge_geometry(e: Column, ax: Column, ay: Column, rx: Column, ry: Column, rr: Column):
    sx, sy = e["bx"] - e["ax"], e["by"] - e["ay"]
    qx, qy = e["ax"] - ax, e["ay"] - ay
    denom = rx * sy - ry * sx
    qr = qx * ry - qy * rx
    qs = qx * sy - qy * sx
    collinear = (denom == 0) & (qr == 0)
    tc = (qx * rx + qy * ry) / rr
    td = ((e["bx"] - ax) * rx + (e["by"] - ay) * ry) / rr
    return sx, sy, denom, qr, qs, collinear, tc, td


def clip_pieces(df: DataFrame, edges: str, keep: list[str]) -> DataFrame:
    """Cut the part [ta, tb] of each segment (ax, ay, bx, by) at region borders.

    Returns ``keep`` + ax, ay, bx, by plus one row per (piece, region) with k, t0, t1 (segment
    parameter units), ``border`` and ``same_dir``. A piece lying on a region's boundary edge is
    listed for every region whose boundary holds it (``border`` true), with ``same_dir`` telling
    whether the segment runs the same way as that edge. Any other piece is listed once, for the
    region that strictly contains its midpoint.
    """
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    rx, ry = bx - ax, by - ay
    rr = rx * rx + ry * ry
    ta, tb = F.col("ta"), F.col("tb")

    def cuts_of(e: Column) -> Column:
        _, _, denom, qr, qs, collinear, tc, td = _edge_geometry(e, ax, ay, rx, ry, rr)
        t = qs / denom
        u = qr / denom
        return (
            F.when((denom != 0) & (u >= 0) & (u <= 1), F.array(t))
            .when(collinear, F.array(tc, td))
            .otherwise(F.array().cast("array<double>"))
        )

    base = ["ax", "ay", "bx", "by"] + [c for c in keep if c not in ("ax", "ay", "bx", "by")]
    cuts = F.filter(F.flatten(F.transform(_edges(edges), cuts_of)), lambda t: (t > ta) & (t < tb))
    with_ts = df.where(tb > ta).select(
        *base, edges, F.array_sort(F.array_distinct(F.concat(F.array(ta, tb), cuts))).alias("_ts")
    )
    ts = F.col("_ts")
    pieces = with_ts.select(
        *base,
        edges,
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size(ts) - 2),
                lambda i: F.struct(ts[i].alias("t0"), ts[i + 1].alias("t1")),
            )
        ).alias("_p"),
    ).select(*base, edges, F.col("_p.t0").alias("t0"), F.col("_p.t1").alias("t1"))

    tm = (F.col("t0") + F.col("t1")) / 2

    def holds(e: Column) -> Column:
        *_, collinear, tc, td = _edge_geometry(e, ax, ay, rx, ry, rr)
        return collinear & tm.between(F.least(tc, td), F.greatest(tc, td))

    def border_entry(e: Column) -> Column:
        sx, sy, *_ = _edge_geometry(e, ax, ay, rx, ry, rr)
        return F.struct(e["k"].alias("k"), ((rx * sx + ry * sy) > 0).alias("same_dir"))

    classified = pieces.withColumn("_mx", ax + rx * tm).withColumn("_my", ay + ry * tm).withColumn(
        "_border", F.array_distinct(F.transform(F.filter(_edges(edges), holds), border_entry))
    )
    classified = with_strict_region(classified, "_mx", "_my", edges, "_inside")
    entry = T.StructType([T.StructField("k", T.StringType()), T.StructField("same_dir", T.BooleanType()),
                          T.StructField("border", T.BooleanType())])
    border_entries = F.transform(
        F.col("_border"), lambda b: F.struct(b["k"].alias("k"), b["same_dir"].alias("same_dir"),
                                             F.lit(True).alias("border"))
    )
    inner = F.when(
        F.col("_inside").isNotNull(),
        F.array(F.struct(F.col("_inside").alias("k"), F.lit(True).alias("same_dir"), F.lit(False).alias("border"))),
    ).otherwise(F.array().cast(T.ArrayType(entry)))
    entries = F.when(F.size("_border") > 0, border_entries.cast(T.ArrayType(entry))).otherwise(inner)
    return classified.select(*base, "t0", "t1", F.explode(entries).alias("_e")).select(
        *base, "t0", "t1", F.col("_e.k").alias("k"), F.col("_e.border").alias("border"),
        F.col("_e.same_dir").alias("same_dir"),
    )
