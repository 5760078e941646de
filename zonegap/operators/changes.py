"""What changed on the map from one fetch to the next.

A fetch is complete for its area and query, so an element that a later fetch lacks has been removed. Each element's
fetches are compared in one window over the element, a fine key; the list of fetches is small and tells which
fetch comes next, also where an element, or every element, is absent from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonegap.functions.text import tags_json
from zonegap.operators.landing import first_in_file_order, join_small, resolve_coordinates

AREA = ["area_name", "query_name"]
ELEMENT = ["osm_type", "osm_id"]


def fetches(nodes: DataFrame) -> DataFrame:
    """Every fetch of an area and query with the times of the one before it and the one after it."""
    in_order = Window.partitionBy(*AREA).orderBy("fetched_at")
    listed = nodes.select(*AREA, "fetched_at").distinct()
    return listed.withColumns({"before": F.lag("fetched_at").over(in_order), "after": F.lead("fetched_at").over(in_order)})


def fetched_points(nodes: DataFrame, of_tags: dict[str, Column], by_element: bool = False) -> DataFrame:
    """The points of every fetch, each landed by itself: keys, fetched_at, lat, lon and the columns ``of_tags``.

    With ``by_element`` all fetches of an element lie in one partition, in order, so that comparing them moves no rows.
    """
    columns = [*AREA, "fetched_at", "elem_pos", *ELEMENT, "lat", "lon", "center", "tags"]
    # What is wanted of the tags is taken before rows are moved, as it is shorter than the whole map.
    rows = resolve_coordinates(nodes.select(*columns)).withColumns(of_tags).drop("center", "tags")
    if by_element:
        rows = rows.repartition(*AREA, *ELEMENT)
    return first_in_file_order(rows, [*AREA, *ELEMENT, "fetched_at"], ["lat", "lon", *of_tags])


def element_changes(nodes: DataFrame) -> DataFrame:
    """One row per element and fetch in which it was added, removed or changed since the fetch before.

    ``moved`` and ``retagged`` tell what changed, and are null for added and removed elements. A new version with
    the same place and tags is no change, and the first fetch of an area and query has none. Applied in order
    to the first fetch, the changes give the latest.
    """
    points = fetched_points(nodes, {"tags_json": tags_json(F.col("tags"))}, by_element=True)
    points = join_small(points, fetches(nodes), [*AREA, "fetched_at"])
    in_order = Window.partitionBy(*AREA, *ELEMENT).orderBy("fetched_at")
    state = F.struct("fetched_at", "lat", "lon", "tags_json")
    points = points.withColumns({"earlier": F.lag(state).over(in_order), "later_at": F.lead("fetched_at").over(in_order)})

    was_there = F.coalesce(F.col("earlier.fetched_at") == F.col("before"), F.lit(False))
    moved = (F.col("earlier.lat") != F.col("lat")) | (F.col("earlier.lon") != F.col("lon"))
    retagged = F.col("earlier.tags_json") != F.col("tags_json")
    nothing = F.lit(None).cast("boolean")

    def event(at: str, change: str, moved=nothing, retagged=nothing):
        return F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), moved.alias("moved"), retagged.alias("retagged"))

    arrived = F.when(F.col("before").isNotNull() & ~was_there, event("fetched_at", "added")).when(
        was_there & (moved | retagged), event("fetched_at", "changed", moved, retagged)
    )
    left = F.when(F.col("after").isNotNull() & ~F.col("later_at").eqNullSafe(F.col("after")), event("after", "removed"))
    events = points.select(*AREA, *ELEMENT, "lat", "lon", F.explode(F.array_compact(F.array(arrived, left))).alias("e"))
    return events.select(*AREA, F.col("e.at").alias("fetched_at"), *ELEMENT, "e.change", "e.moved", "e.retagged", "lat", "lon")
