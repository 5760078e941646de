"""Distributed spatial joins between big layers (points, lines, polygons) and a region layer.

Regions (zones or tracts) are turned into directed boundary edges, interior on the left. A grid over
both coordinates files them: the row of a grid block holds the edges, at the block's height, of every
region that reaches the block. A ray from a point in the block towards +x crosses a region's border
the right number of times if all the region's edges at its height are known, so one row settles which
region holds the point, and far regions are never looked at. The grid exists at a few cell sizes, and
a segment or polygon takes the smallest whose block covers it. The big side is thus joined on one
block key, and every spatial test is a higher-order expression over the joined row.

The grid grows with the detail of the region outlines, not with the data. It is broadcast when its
checked size is below ``broadcast_max_edges``; beyond that it is a shuffle join on the block key, where
adaptive execution splits hot blocks.

Cutting happens in degrees taken as a plane; lengths and areas are measured after projecting the
cut pieces to Lambert-93.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonegap.functions.geometry import lambert93_xy, oriented_polygon
from zonegap.functions.planar import EDGE, clip_pieces, ray_crosses, with_strict_region

#: Side of the smallest cells in degrees; each further level has cells GROWTH times as wide.
DEFAULT_CELL_SIZE = 0.002
LEVELS, GROWTH = 3, 4
DEFAULT_BROADCAST_MAX_EDGES = 2_000_000
#: Degrees by which outlines are taken to reach further, against rounding at cell borders.
MARGIN = 1e-9
BLOCK = ["_level", "_cx", "_cy"]
#: Cells in degrees in which edges of one region meet, and the distance at which a point touches an edge.
UNION_CELL = 0.005
TOUCH = 1e-9


def polygon_edges(df: DataFrame, key: str, geometry: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Directed boundary edges (k, ax, ay, bx, by) of a polygon layer, interior on the left.

    Zero-length edges are dropped. Only the ``carry`` columns are kept beside them.
    """
    rings = df.select(
        F.col(key).cast("string").alias("k"),
        *carry,
        F.explode(F.flatten(oriented_polygon(F.col(geometry)))).alias("ring"),
    )
    segs = rings.select(
        "k",
        *carry,
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size("ring") - 2, F.lit(0))),
                lambda i: F.struct(F.col("ring")[i].alias("a"), F.col("ring")[i + 1].alias("b")),
            )
        ).alias("s"),
    ).where(F.size("ring") >= 2)
    return segs.select(
        "k",
        *carry,
        F.col("s.a.x").alias("ax"),
        F.col("s.a.y").alias("ay"),
        F.col("s.b.x").alias("bx"),
        F.col("s.b.y").alias("by"),
    ).where((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by")))


def _net_edges(edges: DataFrame) -> DataFrame:
    """Each stretch once, with the number ``n`` by which its uses in this direction exceed those in the other."""
    a = F.struct(F.col("ax").alias("x"), F.col("ay").alias("y"))
    b = F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))
    n = F.col("n") if "n" in edges.columns else F.lit(1)
    keyed = edges.select("k", F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"), F.when(a < b, n).otherwise(-n).alias("n"))
    net = keyed.groupBy("k", "lo", "hi").agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    start, end = (F.when(F.col("n") > 0, F.col(p)).otherwise(F.col(q)) for p, q in (("lo", "hi"), ("hi", "lo")))
    return net.select("k", start["x"].alias("ax"), start["y"].alias("ay"), end["x"].alias("bx"), end["y"].alias("by"), F.abs("n").alias("n"))


def _cut_points(e: Column, f: Column) -> Column:
    """Points (x, y) inside edge e where edge f ends on it or crosses it."""
    ex, ey, fx, fy = e["bx"] - e["ax"], e["by"] - e["ay"], f["bx"] - f["ax"], f["by"] - f["ay"]
    length = F.hypot(ex, ey)

    def touches(g: Column, gx: Column, gy: Column, size: Column, x: Column, y: Column) -> Column:
        along = ((x - g["ax"]) * gx + (y - g["ay"]) * gy) / size
        aside = ((x - g["ax"]) * gy - (y - g["ay"]) * gx) / size
        return (F.abs(aside) <= TOUCH) & (along > TOUCH) & (along < size - TOUCH)

    ends = [F.when(touches(e, ex, ey, length, x, y), F.struct(x.alias("x"), y.alias("y"))) for x, y in ((f["ax"], f["ay"]), (f["bx"], f["by"]))]
    turn = ex * fy - ey * fx
    t = ((f["ax"] - e["ax"]) * fy - (f["ay"] - e["ay"]) * fx) / turn
    u = ((f["ax"] - e["ax"]) * ey - (f["ay"] - e["ay"]) * ex) / turn
    inside = (t * length > TOUCH) & (t * length < length - TOUCH) & (u * F.hypot(fx, fy) > TOUCH) & (u * F.hypot(fx, fy) < F.hypot(fx, fy) - TOUCH)
    # Both edges must be cut at the same numbers, so the crossing is always taken along the lesser one.
    first = e < f
    x = F.when(first, e["ax"] + t * ex).otherwise(f["ax"] + u * fx)
    y = F.when(first, e["ay"] + t * ey).otherwise(f["ay"] + u * fy)
    return F.array_compact(F.array(*ends, F.when((turn != 0) & inside, F.struct(x.alias("x"), y.alias("y")))))


def _cut_edges(edges: DataFrame) -> DataFrame:
    """The edges (with n) cut wherever they meet another edge of their region, found in shared grid cells."""
    span = lambda a, b: F.sequence(_cell(F.least(a, b) - MARGIN, UNION_CELL), _cell(F.greatest(a, b) + MARGIN, UNION_CELL))
    edge = F.struct("ax", "ay", "bx", "by", "n").alias("e")
    cells = edges.select("k", edge, F.explode(span("ax", "bx")).alias("cx"), "ay", "by").select("k", "e", "cx", F.explode(span("ay", "by")).alias("cy"))
    met = cells.groupBy("k", "cx", "cy").agg(F.collect_list("e").alias("es"))  # as many as outlines have there
    cut = F.transform("es", lambda e: F.struct(e.alias("e"), F.flatten(F.transform("es", lambda f: _cut_points(e, f))).alias("points")))
    whole = met.select("k", F.explode(cut).alias("c")).groupBy("k", "c.e").agg(F.array_distinct(F.flatten(F.collect_list("c.points"))).alias("points"))
    away = lambda p: F.hypot(p["x"] - F.col("e.ax"), p["y"] - F.col("e.ay"))
    order = F.transform(F.array_sort(F.transform("points", lambda p: F.struct(away(p).alias("at"), p.alias("p")))), lambda s: s["p"])
    a, b = (F.array(F.struct(F.col(f"e.{end}x").alias("x"), F.col(f"e.{end}y").alias("y"))) for end in "ab")
    pieces = F.arrays_zip(F.concat(a, order).alias("a"), F.concat(order, b).alias("b"))
    return whole.select("k", F.explode(pieces).alias("s"), "e.n").select(
        "k", F.col("s.a.x").alias("ax"), F.col("s.a.y").alias("ay"), F.col("s.b.x").alias("bx"), F.col("s.b.y").alias("by"), "n"
    )


def _outer_edges(pieces: DataFrame) -> DataFrame:
    """The pieces that have their region on the left and nothing of it on the right.

    A ray from a piece's middle towards +x meets as many more rising than falling edges as there are polygons
    over that point, which tells how many lie on the piece's right.
    """
    edge = F.struct("ax", "ay", "bx", "by", "n")
    rows = F.sequence(_cell(F.least("ay", "by"), UNION_CELL), _cell(F.greatest("ay", "by"), UNION_CELL))
    bands = pieces.select("k", edge.alias("e"), F.explode(rows).alias("band")).groupBy("k", "band").agg(F.collect_list("e").alias("es"))
    mx, my = (F.col("ax") + F.col("bx")) / 2, (F.col("ay") + F.col("by")) / 2
    met = F.filter("es", lambda e: ray_crosses(e, mx, my) & (e != edge))
    over = F.aggregate(met, F.lit(0).cast("long"), lambda n, e: n + F.when(e["by"] > e["ay"], e["n"]).otherwise(-e["n"]))
    own = (F.col("by") < F.col("ay")) | ((F.col("by") == F.col("ay")) & (F.col("bx") > F.col("ax")))
    right = over - F.when(own, F.col("n")).otherwise(0)
    return pieces.withColumn("band", _cell(my, UNION_CELL)).join(bands, ["k", "band"]).where(right == 0).select("k", "ax", "ay", "bx", "by")


def dissolve_edges(edges: DataFrame) -> DataFrame:
    """Union of the polygons sharing a key, as boundary edges with the interior on the left.

    An edge shared by two members appears once in each direction and cancels, which leaves little more than
    the outline of a clean tiling. What is left is cut where edges meet, so that borders with different
    vertices cancel too, and pieces inside an overlap are dropped. Points within 0.1 mm of an edge count as on it.
    """
    return _outer_edges(_net_edges(_cut_edges(_net_edges(edges))))


def _cell(v: Column, size: Column | float) -> Column:
    return F.floor(v / size).cast("long")


def _level(reach: Column, cell_size: float) -> tuple[Column, Column]:
    """The smallest level whose cells are at least as wide as ``reach`` (else the top one), and their width."""
    level = F.lit(LEVELS - 1)
    for n in reversed(range(LEVELS - 1)):
        level = F.when(reach <= cell_size * GROWTH**n, n).otherwise(level)
    return level, F.lit(cell_size) * F.pow(F.lit(float(GROWTH)), level)


def grid_table(edges: DataFrame, cell_size: float) -> DataFrame:
    """(_level, _cx, _cy, edges): for each block of two by two cells, the edges that decide what lies in it.

    These are all edges at the block's height of each region whose outline there reaches the block. A block
    is named by its lowest cell, so whatever is at most one cell wide and high fits the block of its lowest
    corner.
    """
    levels = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(cell_size * GROWTH**n).alias("size")) for n in range(LEVELS)])
    e = F.struct(F.col("k").cast("string").alias("k"), "ax", "ay", "bx", "by").cast(EDGE)
    size = F.col("level.size")
    rows = edges.select("k", e.alias("e"), F.explode(levels).alias("level")).select(
        "k", "e", "level",
        F.explode(F.sequence(
            _cell(F.least("e.ay", "e.by") - MARGIN, size) - 1, _cell(F.greatest("e.ay", "e.by") + MARGIN, size)
        )).alias("_cy"),
    )
    per_region = rows.groupBy("k", "level", "_cy").agg(
        F.collect_list("e").alias("es"),
        F.min(F.least("e.ax", "e.bx")).alias("west"),
        F.max(F.greatest("e.ax", "e.bx")).alias("east"),
    )
    blocks = per_region.select(
        F.col("level.n").alias("_level"), "_cy", "es",
        F.explode(F.sequence(
            _cell(F.col("west") - MARGIN, size) - 1, _cell(F.col("east") + MARGIN, size)
        )).alias("_cx"),
    )
    return blocks.groupBy(*BLOCK).agg(F.flatten(F.collect_list("es")).alias("edges"))


@dataclass
class RegionLayer:
    """Boundary edges of non-overlapping regions, with their grid index for spatial joins."""

    edges: DataFrame
    cell_size: float = DEFAULT_CELL_SIZE
    broadcast_max_edges: int = DEFAULT_BROADCAST_MAX_EDGES
    _grid: DataFrame | None = field(default=None, repr=False)
    _broadcast: bool | None = field(default=None, repr=False)

    @classmethod
    def from_polygons(cls, df: DataFrame, key: str, geometry: str, **kw) -> "RegionLayer":
        return cls(polygon_edges(df, key, geometry), **kw)

    def grid(self) -> DataFrame:
        if self._grid is None:
            self._grid = grid_table(self.edges, self.cell_size).persist()
            entries = self._grid.agg(F.coalesce(F.sum(F.size("edges")), F.lit(0))).first()[0]
            self._broadcast = entries <= self.broadcast_max_edges
        return self._grid

    def side(self) -> DataFrame:
        """The grid, broadcast when its counted size allows."""
        grid = self.grid()
        return F.broadcast(grid) if self._broadcast else grid

    def attach(self, df: DataFrame, x: Column, y: Column) -> DataFrame:
        """Join each row to the edges that decide which region holds the point (column ``edges``)."""
        keyed = df.withColumns(
            {"_level": F.lit(0), "_cx": _cell(x, self.cell_size), "_cy": _cell(y, self.cell_size)}
        )
        return keyed.join(self.side(), BLOCK, "left").drop(*BLOCK)


def point_in_regions(df: DataFrame, layer: RegionLayer, x: str, y: str, out: str) -> DataFrame:
    """Left join of points to the region strictly containing them (NULL on a border or outside)."""
    joined = layer.attach(df, F.col(x), F.col(y))
    return with_strict_region(joined, x, y, "edges", out).drop("edges")


def segment_blocks(df: DataFrame, cell_size: float) -> DataFrame:
    """Key segments (ax, ay, bx, by) by the grid block that covers them: adds the block, ta and tb.

    A segment stays whole (ta = 0, tb = 1) unless it is longer than the widest cells; then it is listed in
    equal parts, each with its parameter range.
    """
    rx, ry = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    reach = F.greatest(F.abs(rx), F.abs(ry))
    n = F.floor(reach / F.lit(cell_size * GROWTH ** (LEVELS - 1))) + 1
    parts = df.withColumn("_n", n).withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
    ranged = parts.select(*df.columns, (F.col("_i") / F.col("_n")).alias("ta"), ((F.col("_i") + 1) / F.col("_n")).alias("tb"),
                          (reach / F.col("_n")).alias("_reach"))
    level, size = _level(F.col("_reach"), cell_size)
    west = F.col("ax") + F.least(rx * F.col("ta"), rx * F.col("tb"))
    south = F.col("ay") + F.least(ry * F.col("ta"), ry * F.col("tb"))
    return ranged.select(
        *df.columns, "ta", "tb", level.alias("_level"), _cell(west, size).alias("_cx"), _cell(south, size).alias("_cy")
    )


def clip_segments(df: DataFrame, layer: RegionLayer) -> DataFrame:
    """Cut segments (ax, ay, bx, by plus any attributes) at region borders.

    One row per (segment piece, region) with columns k, t0, t1, border, same_dir and the piece's
    end points px0, py0, px1, py1 in degrees.
    """
    # Inner join: a segment whose block no region reaches lies in no region.
    joined = segment_blocks(df, layer.cell_size).join(layer.side(), BLOCK)
    # Edges above, below or west of the segment neither cut it nor meet a ray from it towards +x.
    near = F.filter(
        "edges",
        lambda e: (F.greatest(e["ay"], e["by"]) >= F.least("ay", "by") - MARGIN)
        & (F.least(e["ay"], e["by"]) <= F.greatest("ay", "by") + MARGIN)
        & (F.greatest(e["ax"], e["bx"]) >= F.least("ax", "bx") - MARGIN),
    )
    keep = [c for c in df.columns]
    pieces = clip_pieces(joined.withColumn("edges", near), "edges", keep)
    rx, ry = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    return pieces.select(
        *keep,
        "k", "t0", "t1", "border", "same_dir",
        (F.col("ax") + rx * F.col("t0")).alias("px0"),
        (F.col("ay") + ry * F.col("t0")).alias("py0"),
        (F.col("ax") + rx * F.col("t1")).alias("px1"),
        (F.col("ay") + ry * F.col("t1")).alias("py1"),
    )


def projected_length(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Lambert-93 length in metres of the straight piece between two degree points."""
    ex0, ny0 = lambert93_xy(x0, y0)
    ex1, ny1 = lambert93_xy(x1, y1)
    return F.hypot(ex1 - ex0, ny1 - ny0)


def _runs(points: str) -> Column:
    """The sorted points of a column in runs of about the square root of their number, each with its ends."""
    n = F.size(points)
    length = F.greatest(F.ceil(F.sqrt(n)).cast("int"), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)), length)
    runs = F.transform(starts, lambda i: F.slice(points, i, length))
    return F.transform(runs, lambda r: F.struct(F.get(r, 0).alias("first"), F.get(r, F.size(r) - 1).alias("last"), r.alias("points")))


def _cut_at_vertices(s: Column) -> Column:
    """A segment with a < b, cut at the points of ``_runs`` that lie on it.

    Only runs that reach between a and b are searched, so a long line is not compared point by point with itself.
    """
    a, b = s["a"], s["b"]
    near = F.flatten(F.transform(F.filter("_runs", lambda r: (r["last"] > a) & (r["first"] < b)), lambda r: r["points"]))
    on = F.filter(
        near,
        lambda p: (p > a) & (p < b)
        & ((b["x"] - a["x"]) * (p["y"] - a["y"]) == (b["y"] - a["y"]) * (p["x"] - a["x"])),
    )
    # Along a straight segment the order of points is their order by x, then y.
    starts = F.array_sort(F.concat(F.array(a), on))
    ends = F.array_sort(F.concat(on, F.array(b)))
    return F.when(F.size(on) == 0, F.array(s)).otherwise(
        F.zip_with(starts, ends, lambda p, q: F.struct(p.alias("a"), q.alias("b")))
    )


def line_segments(df: DataFrame, line: str, keep: list[str], dedup_retrace: bool) -> DataFrame:
    """Explode a line column into segments (ax, ay, bx, by) carrying ``keep`` columns.

    With ``dedup_retrace`` a stretch the line runs more than once (in either direction, also in part)
    is kept once; this is done inside the row, without a shuffle.
    """
    seg = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(line) - 2, F.lit(0))),
        lambda i: F.struct(F.col(line)[i].alias("a"), F.col(line)[i + 1].alias("b")),
    )
    seg = F.filter(seg, lambda s: s["a"] != s["b"])
    rows = df.where(F.size(line) >= 2)
    if dedup_retrace:
        # Cut each segment at the line's own vertices on it, so that retraced stretches become equal
        # segments; then normalize direction, sort, and keep each once.
        norm = F.transform(
            seg, lambda s: F.struct(F.least(s["a"], s["b"]).alias("a"), F.greatest(s["a"], s["b"]).alias("b"))
        )
        rows = rows.select(*keep, F.array_sort(F.array_compact(line)).alias("_sorted"), norm.alias("_whole"))
        points = F.filter("_sorted", lambda p, i: (i == 0) | (p != F.col("_sorted")[F.greatest(i - 1, F.lit(0))]))
        rows = rows.select(*keep, points.alias("_points"), "_whole")
        rows = rows.select(*keep, _runs("_points").alias("_runs"), "_whole")
        rows = rows.select(*keep, F.array_sort(F.flatten(F.transform("_whole", _cut_at_vertices))).alias("_segs"))
        srt = F.col("_segs")
        seg = F.filter(srt, lambda s, i: (i == 0) | (s != srt[F.greatest(i - 1, F.lit(0))]))
    rows = rows.select(*keep, F.explode(seg).alias("s"))
    return rows.select(
        *keep,
        F.col("s.a.x").alias("ax"),
        F.col("s.a.y").alias("ay"),
        F.col("s.b.x").alias("bx"),
        F.col("s.b.y").alias("by"),
    )


def clip_lines(lines: DataFrame, layer: RegionLayer, line: str, keys: list[str]) -> DataFrame:
    """Length in km of each line inside or on the boundary of each region it meets.

    A stretch on a border between two regions counts for both; a retraced stretch counts once.
    Returns ``keys`` + (region, length_km) for positive lengths.
    """
    segs = line_segments(lines, line, keys, dedup_retrace=True)
    pieces = clip_segments(segs, layer)
    length = projected_length(F.col("px0"), F.col("py0"), F.col("px1"), F.col("py1"))
    out = pieces.groupBy(*keys, F.col("k").alias("region")).agg((F.sum(length) / 1000.0).alias("length_km"))
    return out.where(F.col("length_km") > 0)


def polygon_region_edges(polys: DataFrame, layer: RegionLayer) -> DataFrame:
    """Each polygon (geometry ``g``) with each region edge ``re`` whose bounding box meets its own, once."""
    points = F.flatten(F.flatten("g"))
    xs, ys = F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])
    boxed = polys.withColumns(
        {"_x0": F.array_min(xs), "_x1": F.array_max(xs), "_y0": F.array_min(ys), "_y1": F.array_max(ys)}
    ).drop("g")
    reach = F.greatest(F.col("_x1") - F.col("_x0"), F.col("_y1") - F.col("_y0"))
    level, size = _level(reach, layer.cell_size)
    # One block covers a polygon no wider than the widest cells; a larger one reads a block per cell.
    wide = reach > layer.cell_size * GROWTH ** (LEVELS - 1)
    keyed = boxed.withColumns({"_level": level, "_size": size}).withColumns({
        "_gx0": _cell(F.col("_x0"), F.col("_size")), "_gy0": _cell(F.col("_y0"), F.col("_size")),
        "_gx1": _cell(F.when(wide, F.col("_x1")).otherwise(F.col("_x0")), F.col("_size")),
        "_gy1": _cell(F.when(wide, F.col("_y1")).otherwise(F.col("_y0")), F.col("_size")),
    })
    blocks = keyed.withColumn("_cx", F.explode(F.sequence("_gx0", "_gx1"))).withColumn(
        "_cy", F.explode(F.sequence("_gy0", "_gy1"))
    )

    def meets(e: Column) -> Column:
        west, east = F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"])
        south, north = F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])
        boxes = (west <= F.col("_x1")) & (east >= F.col("_x0")) & (south <= F.col("_y1")) & (north >= F.col("_y0"))
        # Several blocks can list an edge; it counts in the polygon's first cell that it reaches.
        first_x = F.greatest(F.col("_gx0"), F.least(F.col("_gx1"), _cell(west, F.col("_size"))))
        first_y = F.greatest(F.col("_gy0"), F.least(F.col("_gy1"), _cell(south, F.col("_size"))))
        return boxes & (F.col("_cx") == first_x) & (F.col("_cy") == first_y)

    joined = blocks.join(layer.side(), BLOCK)
    return joined.select(*[c for c in polys.columns if c != "g"], F.explode(F.filter("edges", meets)).alias("re"))


def clip_polygon_areas(polys: DataFrame, key: str, geometry: str, layer: RegionLayer) -> DataFrame:
    """Area in m2 of each polygon's intersection with each region it overlaps.

    By Green's theorem the intersection area is the shoelace sum over its boundary: the polygon's
    edge pieces inside the region, the region's edge pieces inside the polygon, and shared pieces
    running the same way, once. Each sum is a plain aggregate; no ring is rebuilt. Shoelace terms
    are taken in Lambert-93 relative to the polygon's first vertex to keep digits.
    Returns (key, region, area_m2) for positive areas.
    """
    ox, oy = lambert93_xy(
        F.col(geometry)[0][0][0]["x"], F.col(geometry)[0][0][0]["y"]
    )
    base = polys.select(
        F.col(key).alias("pid"), F.col(geometry).alias("g"), ox.alias("ox"), oy.alias("oy")
    ).where(F.size("g") > 0).persist()  # read for the polygons' edges and for those of the regions

    def term(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
        e0, n0 = lambert93_xy(x0, y0)
        e1, n1 = lambert93_xy(x1, y1)
        return (e0 - F.col("ox")) * (n1 - F.col("oy")) - (e1 - F.col("ox")) * (n0 - F.col("oy"))

    # Polygon edges cut by region borders: pieces inside a region, or on its border the same way.
    own = polygon_edges(base, "pid", "g", carry=("pid", "ox", "oy")).drop("k")
    own_pieces = clip_segments(own, layer).where(~F.col("border") | F.col("same_dir"))
    part1 = own_pieces.select(
        "pid", F.col("k").alias("region"), term(F.col("px0"), F.col("py0"), F.col("px1"), F.col("py1")).alias("c")
    )

    # Region edges cut by the polygon's own boundary: pieces strictly inside the polygon.
    poly_edges = F.flatten(
        F.transform(
            F.flatten(oriented_polygon(F.col("g"))),
            lambda ring: F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0))),
                lambda i: F.struct(
                    F.col("pid").cast("string").alias("k"),
                    ring[i]["x"].alias("ax"),
                    ring[i]["y"].alias("ay"),
                    ring[i + 1]["x"].alias("bx"),
                    ring[i + 1]["y"].alias("by"),
                ).cast(EDGE),
            ),
        )
    )
    candidates = polygon_region_edges(base.withColumn("pe", poly_edges), layer)
    re_seg = candidates.select(
        "pid", "ox", "oy", "pe",
        F.col("re.k").alias("region"),
        F.col("re.ax").alias("ax"), F.col("re.ay").alias("ay"),
        F.col("re.bx").alias("bx"), F.col("re.by").alias("by"),
        F.lit(0.0).alias("ta"), F.lit(1.0).alias("tb"),
    )
    re_pieces = clip_pieces(re_seg, "pe", ["pid", "ox", "oy", "region"]).where(~F.col("border"))
    rx, ry = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    part2 = re_pieces.select(
        "pid",
        "region",
        term(
            F.col("ax") + rx * F.col("t0"),
            F.col("ay") + ry * F.col("t0"),
            F.col("ax") + rx * F.col("t1"),
            F.col("ay") + ry * F.col("t1"),
        ).alias("c"),
    )
    area = part1.unionByName(part2).groupBy("pid", "region").agg((F.sum("c") / 2).alias("area_m2"))
    return area.where(F.col("area_m2") > 0).withColumnRenamed("pid", key)


def region_moments(edges: DataFrame, ox: float, oy: float) -> DataFrame:
    """Per region: signed area and first moments of its outline in the edge coordinates.

    Returns (k, a2, mx, my): twice the area, and the sums giving the centroid as
    (ox + mx / (3 a2), oy + my / (3 a2)). Coordinates are taken relative to (ox, oy).
    """
    x0, y0 = F.col("ax") - F.lit(ox), F.col("ay") - F.lit(oy)
    x1, y1 = F.col("bx") - F.lit(ox), F.col("by") - F.lit(oy)
    c = x0 * y1 - x1 * y0
    return edges.groupBy("k").agg(
        F.sum(c).alias("a2"), F.sum((x0 + x1) * c).alias("mx"), F.sum((y0 + y1) * c).alias("my")
    )


def projected_edges(edges: DataFrame) -> DataFrame:
    """Edges with both ends projected to Lambert-93 metres."""
    ax, ay = lambert93_xy(F.col("ax"), F.col("ay"))
    bx, by = lambert93_xy(F.col("bx"), F.col("by"))
    return edges.select("k", ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"))
