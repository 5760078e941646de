"""Jobs on the fetched map elements over time, and on how far places are from the nearest target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonegap.functions.geometry import lambert93_xy
from zonegap.functions.text import tag
from zonegap.operators import changes, nearest, selection, spatial, zones
from zonegap.plans import common

ZONE_KEY = zones.ZONE_KEY


def map_element_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements added, removed, moved or retagged between successive fetches of an area and query."""
    return changes.element_changes(common.raw(spark, data_dir, "osm_nodes"))


def zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets of each zone in every fetch of an area that has had any there, with the change since the fetch before."""
    nodes = common.raw(spark, data_dir, "osm_nodes").where(F.col("query_name") == selection.TARGET_QUERY)
    targets = changes.fetched_points(nodes, {"amenity": tag(F.col("tags"), "amenity")}).where(selection.is_target())
    placed = spatial.point_in_regions(targets, common.zone_layer(spark, data_dir), "lon", "lat", "_zone")
    counts = placed.groupBy(F.col("_zone").alias(ZONE_KEY), "area_name", "fetched_at").agg(F.count(F.lit(1)).alias("n")).persist()
    # Counts are one row per zone and fetch. The points in no zone are left out here, after they were counted.
    seen = counts.where(F.col(ZONE_KEY).isNotNull()).select(ZONE_KEY, "area_name").distinct()
    every = seen.join(changes.fetches(nodes).select("area_name", "fetched_at"), "area_name")
    trend = every.join(counts, [ZONE_KEY, "area_name", "fetched_at"], "left").withColumn("target_count", F.coalesce("n", F.lit(0).cast("long")))
    before = F.lag("target_count").over(Window.partitionBy(ZONE_KEY, "area_name").orderBy("fetched_at"))
    return trend.select(ZONE_KEY, "area_name", "fetched_at", "target_count", (F.col("target_count") - before).alias("change"))


def distance_to_nearest_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from every shop, restaurant and station to the nearest target, wherever that is; null without targets."""
    points = common.points(spark, data_dir, selection.POINT_QUERIES)
    x, y = lambert93_xy(F.col("lon"), F.col("lat"))
    kept = [*changes.AREA, *changes.ELEMENT, "amenity", "shop", "railway", "public_transport", "lat", "lon"]
    points = points.select(*kept, x.alias("x"), y.alias("y")).persist()  # read as places, as targets and for the zones
    places = selection.commerce_points(points).unionByName(selection.transport_points(points))
    distances = nearest.nearest_distance(places, selection.target_points(points))
    placed = spatial.point_in_regions(places, common.zone_layer(spark, data_dir), "lon", "lat", ZONE_KEY)
    return placed.join(distances, ["x", "y"], "left").select(
        "area_name", "query_name", "osm_type", "osm_id", ZONE_KEY, F.col("distance").alias("nearest_m")
    )
