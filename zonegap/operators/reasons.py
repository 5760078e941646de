"""Why each raw row is used in the master table or left out of it.

Where the jobs filter, these functions keep every row and note the first reason that applies to it, in column
``reason``. The tests and their order are those of the jobs. Each function takes one raw table and returns it whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonegap.functions.text import missing_to_null, pad_code, parse_plain_decimal, tag, zone_from_commune, zone_from_number
from zonegap.operators import landing, polygons, selection, spatial
from zonegap.operators.zones import DEFAULT_PREFIX, ZONE_KEY

USED = "used"
ELEMENT = ["osm_type", "osm_id"]


def _first_reason(*tests: tuple[str, Column]) -> Column:
    """The first reason whose test holds (an unknown outcome does not), else 'used'."""
    return reduce(lambda rest, t: F.when(t[1], t[0]).otherwise(rest), reversed(tests), F.lit(USED))


def _mark(rows: DataFrame, found: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Add ``out``: whether the row's keys are among those of ``found``; a null key never is."""
    marks = found.select(*keys).distinct().withColumn(out, F.lit(True))
    return landing.join_small(rows, marks, keys, "left").withColumn(out, F.coalesce(out, F.lit(False)))


def _landed(elements: DataFrame, group: list[str], usable: Column) -> DataFrame:
    """Add ``_left_out``: why an element's row does not reach the landed layer, else 'used'.

    Of the rows of one element in the latest fetch, the first in file order is landed. Copies are numbered per
    element, by a sort that spills, so many copies of one element cost time and no memory.
    """
    latest = elements.groupBy(*group).agg(F.max("fetched_at").alias("fetched_at"))
    rows = _mark(elements, latest, [*group, "fetched_at"], "_latest")
    rows = rows.withColumn("_open", _first_reason(("superseded", ~F.col("_latest")), ("no_geometry", ~usable)))
    copies = Window.partitionBy(*group, *ELEMENT, "_open").orderBy("elem_pos")
    rows = rows.withColumn("_copy", F.row_number().over(copies))
    again = (F.col("_open") == USED) & (F.col("_copy") > 1)
    return rows.withColumn("_left_out", F.when(again, "repeated").otherwise(F.col("_open")))


def _finish(rows: DataFrame, raw: DataFrame, *tests: tuple[str, Column]) -> DataFrame:
    """The raw columns and the reason: why the row did not land, else the first of the tests that holds."""
    reason = F.when(F.col("_left_out") != USED, F.col("_left_out")).otherwise(_first_reason(*tests))
    return rows.select(*raw.columns, reason.alias("reason"))


def point_reasons(nodes: DataFrame, zone_layer: spatial.RegionLayer) -> DataFrame:
    """Reasons: superseded, no_geometry, repeated, excluded (no target, shop or station), outside (in no zone)."""
    lat, lon = landing.coordinates()
    rows = _landed(nodes.withColumns({"_lat": lat, "_lon": lon}), ["area_name", "query_name"], landing.located("_lat", "_lon"))
    rows = spatial.point_in_regions(rows, zone_layer, "_lon", "_lat", "_zone")
    tagged = rows.withColumns({name: tag(F.col("tags"), name) for name in landing.POINT_TAGS})
    return _finish(tagged, nodes, ("excluded", ~selection.is_counted_point()), ("outside", F.col("_zone").isNull()))


def road_reasons(ways: DataFrame, zone_layer: spatial.RegionLayer) -> DataFrame:
    """Reasons: superseded, no_geometry, repeated, excluded (no road), outside (no stretch in a zone)."""
    roads = selection.road_ways(landing.land_road_lines(ways))
    keys = ["area_name", "osm_id"]
    rows = _landed(ways, ["area_name"], F.coalesce(F.size("geometry") >= 2, F.lit(False)))
    rows = _mark(rows, spatial.clip_lines(roads, zone_layer, "geometry", keys), keys, "_inside")
    tagged = rows.withColumn("highway", tag(F.col("tags"), "highway"))
    return _finish(tagged, ways, ("excluded", ~selection.is_road()), ("outside", ~F.col("_inside")))


def green_reasons(green: DataFrame, zone_layer: spatial.RegionLayer) -> DataFrame:
    """Reasons: excluded (planters, street decorations), no_geometry, outside (no area in a zone).

    Outlines are told apart by their text, so records that share an id are judged one by one.
    """
    keyed = green.withColumn("_outline", F.sha2("geom", 256))
    shapes = polygons.green_space_layer(keyed.withColumn("green_id", F.col("_outline"))).dropDuplicates(["green_id"]).persist()
    shapes = shapes.withColumnRenamed("green_id", "_outline")
    rows = _mark(keyed, shapes, ["_outline"], "_shape")
    rows = _mark(rows, spatial.clip_polygon_areas(shapes, "_outline", "geometry", zone_layer), ["_outline"], "_inside")
    reason = _first_reason(
        ("excluded", ~polygons.is_counted_green()), ("no_geometry", ~F.col("_shape")), ("outside", ~F.col("_inside"))
    )
    return rows.select(*green.columns, reason.alias("reason"))


def tract_reasons(tracts: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Reason: outside (the commune lacks the prefix)."""
    inside = pad_code(F.col("code_insee"), 5).startswith(prefix)
    return tracts.withColumn("reason", _first_reason(("outside", ~F.coalesce(inside, F.lit(False)))))


def census_reasons(census: DataFrame, zones: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Reasons: no_code, outside (another prefix, or no zone), no_value (no population)."""
    rows = _mark(census.withColumn(ZONE_KEY, zone_from_commune(F.col("COM"))), zones, [ZONE_KEY], "_zone")
    reason = _first_reason(
        ("no_code", F.col("COM").isNull()),
        ("outside", ~pad_code(F.col("COM"), 5).startswith(prefix) | ~F.col("_zone")),
        ("no_value", missing_to_null(F.col("P22_POP").cast("double")).isNull()),
    )
    return rows.select(*census.columns, reason.alias("reason"))


def terrace_reasons(permits: DataFrame, zones: DataFrame) -> DataFrame:
    """Reasons: no_code (no number), outside (no zone), no_value (a side that is no number)."""
    rows = _mark(permits.withColumn(ZONE_KEY, zone_from_number(F.col("arrondissement"))), zones, [ZONE_KEY], "_zone")
    reason = _first_reason(
        ("no_code", F.col(ZONE_KEY).isNull()),
        ("outside", ~F.col("_zone")),
        ("no_value", parse_plain_decimal(F.col("longueur")).isNull() | parse_plain_decimal(F.col("largeur")).isNull()),
    )
    return rows.select(*permits.columns, reason.alias("reason"))


def school_reasons(rolls: DataFrame, zones: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Reasons: no_period, superseded (not the file's latest school year), no_code, outside (another prefix, or no zone)."""
    latest = rolls.groupBy("source_file").agg(F.max("annee_scol").alias("annee_scol"))
    rows = _mark(rolls, latest, ["source_file", "annee_scol"], "_latest")
    rows = _mark(rows.withColumn(ZONE_KEY, zone_from_commune(F.col("arr_insee"))), zones, [ZONE_KEY], "_zone")
    reason = _first_reason(
        ("no_period", F.col("annee_scol").isNull()),
        ("superseded", ~F.col("_latest")),
        ("no_code", F.col("arr_insee").isNull()),
        ("outside", ~F.col("arr_insee").startswith(prefix) | ~F.col("_zone")),
    )
    return rows.select(*rolls.columns, reason.alias("reason"))
