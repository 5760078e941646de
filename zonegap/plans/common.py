"""Shared steps of the jobs: reading the raw tables of a data folder and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.operators import landing, polygons, selection, zones
from zonegap.operators.spatial import RegionLayer
from zonegap.session import data_output_root
from zonegap.sources.catalog import read_source


#: Quoted text with a header, written and read; outer spaces and line breaks of names are part of them.
CSV_EXPORT = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
}


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, name, data_dir)


def write_table(df: DataFrame, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite the named result table of this data folder and return it read back.

    Reading the written table back cuts the lineage, so later steps restart from stored data.
    """
    spark = df.sparkSession
    path = f"{data_output_root(spark, data_dir)}/{name}"
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def points(spark: SparkSession, data_dir: str, queries: list[str] | None = None) -> DataFrame:
    """Landed points, of the named fetch queries only when given.

    Landing works per (area, query), so keeping only some queries first changes none of their
    rows, and the filter reaches both scans of the fetched rows (the latest-fetch side too).
    """
    nodes = raw(spark, data_dir, "osm_nodes")
    if queries is not None:
        nodes = nodes.where(F.col("query_name").isin(queries))
    return landing.land_map_points(nodes)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_road_lines(raw(spark, data_dir, "osm_ways"))


def tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.tract_layer(raw(spark, data_dir, "iris_tracts"))


def zone_layer(spark: SparkSession, data_dir: str, prefix: str = zones.DEFAULT_PREFIX) -> RegionLayer:
    return zones.zone_region_layer(tracts(spark, data_dir), prefix)


def green_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.green_space_layer(raw(spark, data_dir, "green_spaces"))


def roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.road_ways(lines(spark, data_dir))


def zone_counts(points_in_zone: DataFrame, zone_col: str, out: str) -> DataFrame:
    """Points per zone; points in no zone are dropped and empty zones are absent."""
    # The NULL zone is dropped after grouping, by a condition that also reads the count: a filter on
    # the zone alone would be pushed below the projection computing it and run the test twice.
    return (
        points_in_zone.groupBy(F.col(zone_col).alias(zones.ZONE_KEY))
        .agg(F.count(F.lit(1)).alias(out))
        .where(F.col(zones.ZONE_KEY).isNotNull() | F.col(out).isNull())
    )
