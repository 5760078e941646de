"""Distance from each point of one layer to the nearest point of another, without comparing all pairs.

The other layer is filed in a pyramid of square cells, each an eighth as wide as the one that holds it. A cell
lists the filled cells inside it, each with one of its points. A search starts at the widest cells and goes inwards:
the points seen bound the distance from above, and a cell is only entered while its near side is within that bound.
So a far-off crowd of points costs a few cells, not its number of points. Points at the same place are searched
for, and found, once.

Most places need no search: where points lie about evenly, the nearest one is among the few in the block of two by two
cells around the place, and nearer than the block's edge. Only places for which that fails go through the pyramid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonegap.operators.landing import join_small

#: Widths of the cells in units of the plane, from the inside out; powers of two, so that cells nest exactly.
WIDTHS = [2.0**n for n in (3, 6, 9, 12, 15, 18)]
#: Cells of one width that are few enough to be broadcast; each lists at most 64 cells.
BROADCAST_CELLS = 20_000
#: Cells that one cell of the next width can hold.
TOP_CELLS = 64
#: Rounding that distances to the sides of cells may have.
MARGIN = 1e-6
#: Mean number of points wanted in the filled cells that blocks are made of, and the most that one may hold.
BLOCK_MEAN, BLOCK_MOST = 6, 100


def _cell(v: Column, width: float) -> Column:
    return F.floor(v / width)


def cell_pyramid(points: DataFrame) -> list[tuple[DataFrame, int]]:
    """For each width, the cells (cx, cy) filled by distinct points, with what they hold (structs of cx, cy, x, y), and their number.

    It ends at the first width with no more cells than one cell can hold: a search can start from all of them.
    """
    inner = points.select(F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"), "x", "y")
    tables = []
    for width in WIDTHS:
        table = inner.groupBy(_cell(F.col("x"), width).alias("_cx"), _cell(F.col("y"), width).alias("_cy")).agg(
            F.collect_list(F.struct("cx", "cy", "x", "y")).alias("held")
        )
        table = table.withColumnsRenamed({"_cx": "cx", "_cy": "cy"}).persist()
        tables.append((table, table.count()))
        if tables[-1][1] <= TOP_CELLS:
            break
        inner = table.select("cx", "cy", F.col("held")[0]["x"].alias("x"), F.col("held")[0]["y"].alias("y"))
    return tables


def _enter(found: DataFrame, table: DataFrame) -> DataFrame:
    """One row per place and open cell, with what the cell holds."""
    entered = found.select("x", "y", "distance", F.explode("cells").alias("c")).select("x", "y", "distance", "c.cx", "c.cy")
    return join_small(entered, table, ["cx", "cy"], max_rows=BROADCAST_CELLS)


def _look(seen: DataFrame, width: float) -> DataFrame:
    """The distance bounded by the points that are ``held``, each in a cell of this width (0 for the points themselves).

    A cell whose point is further off than the bound and that width, along x or y, holds nothing nearer and is
    left out before anything else is worked out.
    """
    seen = seen.withColumn("reach", F.col("distance") + width + MARGIN)
    beside = lambda p: (F.abs(p["x"] - F.col("x")) <= F.col("reach")) & (F.abs(p["y"] - F.col("y")) <= F.col("reach"))
    seen = seen.withColumn("held", F.filter("held", beside))
    shown = F.transform("held", lambda p: F.hypot(p["x"] - F.col("x"), p["y"] - F.col("y")))
    return seen.withColumn("distance", F.least("distance", F.array_min(shown)))


def _go_inwards(seen: DataFrame, width: float) -> DataFrame:
    """One row per place, with the inner cells of this width whose near side is within the bound."""

    def with_side(c: Column) -> Column:
        beside = [F.greatest(c[n] * width - F.col(v), F.col(v) - (c[n] + 1) * width, F.lit(0.0)) for n, v in (("cx", "x"), ("cy", "y"))]
        return F.struct(c["cx"].alias("cx"), c["cy"].alias("cy"), F.hypot(*beside).alias("side"))

    within = lambda cells: F.filter(cells, lambda c: c["side"] <= F.col("distance") + MARGIN)
    opened = _look(seen, width).select("x", "y", "distance", within(F.transform("held", with_side)).alias("cells"))
    bounded = opened.groupBy("x", "y").agg(F.min("distance").alias("distance"), F.flatten(F.collect_list("cells")).alias("cells"))
    return bounded.withColumn("cells", within(F.col("cells")))


def block_width(n: int, tables: list[tuple[DataFrame, int]]) -> float:
    """Width at which filled cells hold about the wanted number of the ``n`` points, judged by the cells of the pyramid."""
    for width, (_, cells) in zip(WIDTHS, tables):
        mean = n / max(1, cells)
        if mean >= BLOCK_MEAN:
            return width / 2 ** math.floor(math.log(mean / BLOCK_MEAN, 4))
    return WIDTHS[-1]


def _blocks(points: DataFrame, width: float) -> DataFrame:
    """The points ``near`` in each block of two by two cells, named by its lowest cell; blocks with a crowded cell are left out."""
    cells = points.groupBy(_cell(F.col("x"), width).alias("cx"), _cell(F.col("y"), width).alias("cy")).agg(
        F.collect_list(F.struct("x", "y")).alias("held")
    )
    crowded = F.size("held") > BLOCK_MOST
    listed = cells.select("cx", "cy", crowded.alias("crowded"), F.when(~crowded, F.col("held")).alias("held"))
    for c in ("cx", "cy"):
        listed = listed.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c))))
    blocks = listed.groupBy("cx", "cy").agg(F.flatten(F.collect_list("held")).alias("near"), F.max("crowded").alias("crowded"))
    return blocks.where(~F.col("crowded")).drop("crowded")


def look_around(places: DataFrame, points: DataFrame, width: float) -> DataFrame:
    """Places (x, y) with the ``distance`` to the nearest point of their block, infinite without one, and whether it is ``settled``.

    It is settled when nothing outside the block can be nearer.
    """
    # The block whose middle is the cell corner closest to the place: its edge is at least half a cell away.
    keyed = places.select("x", "y", *[_cell(F.col(v) - width / 2, width).alias(c) for v, c in (("x", "cx"), ("y", "cy"))])
    shown = F.transform("near", lambda p: F.hypot(p["x"] - F.col("x"), p["y"] - F.col("y")))
    edge = F.least(*[d for v, c in (("x", "cx"), ("y", "cy")) for d in (F.col(v) - F.col(c) * width, (F.col(c) + 2) * width - F.col(v))])
    seen = keyed.join(_blocks(points, width), ["cx", "cy"], "left")
    found = seen.select("x", "y", F.coalesce(F.array_min(shown), F.lit(float("inf"))).alias("distance"), edge.alias("edge"))
    return found.select("x", "y", "distance", (F.col("distance") < F.col("edge") - MARGIN).alias("settled"))


def nearest_distance(queries: DataFrame, points: DataFrame) -> DataFrame:
    """(x, y, distance): each distinct place of ``queries`` with its distance to the nearest of ``points``.

    Both have plane coordinates x and y. Without points the result is empty; places with a null coordinate are
    left out, and points with one are not found.
    """
    points = points.where("x is not null and y is not null").select("x", "y").distinct().persist()
    tables = cell_pyramid(points)
    top = tables[-1][0].select("cx", "cy", F.col("held")[0].alias("p")).collect()  # cells of 262 km at most: some thousand cover the Earth
    if not top:
        return queries.select("x", "y", F.lit(None).cast("double").alias("distance")).limit(0)
    places = queries.where("x is not null and y is not null").select("x", "y").distinct()
    around = look_around(places, points, block_width(points.count(), tables)).persist()
    settled = around.where("settled").select("x", "y", "distance")
    # Counting stores all of it. Both sides of the union below would otherwise start to work it out at the same time.
    if not around.where("not settled").count():
        return settled
    start = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in (("cx", r.cx), ("cy", r.cy), ("x", r.p.x), ("y", r.p.y))]) for r in top])
    seen = around.where("not settled").select("x", "y", "distance", start.alias("held"))
    for (table, _), width in reversed([*zip(tables, WIDTHS)]):
        seen = _enter(_go_inwards(seen, width), table)
    searched = _look(seen, 0.0).groupBy("x", "y").agg(F.min("distance").alias("distance"))
    return settled.unionByName(searched)
