"""The per-zone master table: the target and seven features from all raw sources.

Each source is reduced to zone grain before it meets the zone table (partial aggregates, then a
shuffle of one row per zone and task), so the final joins are between zone-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.functions.geometry import WGS84, with_srid
from zonegap.functions.text import pad_code
from zonegap.operators import selection, spatial, tables, zones
from zonegap.plans import common
from zonegap.session import data_output_root
from zonegap.sources.schemas import COUNT_COLUMNS, FEATURES, MASTER_SCHEMA, TARGET

ZONE_KEY = zones.ZONE_KEY
ZONE_NAME = zones.ZONE_NAME
MASTER_COLUMNS = [ZONE_KEY, ZONE_NAME, TARGET] + FEATURES


def point_counts(points: DataFrame, layer: spatial.RegionLayer, key: str = ZONE_KEY) -> DataFrame:
    """Target, commerce and transport points strictly inside each region, in one pass over the points."""
    flagged = points.select(
        "lon",
        "lat",
        ((F.col("query_name") == selection.TARGET_QUERY) & selection.is_target()).cast("long").alias("t"),
        ((F.col("query_name") == selection.COMMERCE_QUERY) & selection.is_commerce()).cast("long").alias("c"),
        ((F.col("query_name") == selection.TRANSPORT_QUERY) & selection.is_transport()).cast("long").alias("s"),
    ).where((F.col("t") + F.col("c") + F.col("s")) > 0)
    inside = spatial.point_in_regions(flagged, layer, "lon", "lat", "_zone")
    # The row of points in no region (NULL key) is kept: the left join onto the regions drops it,
    # while a filter on the key would be pushed below the projection and run the test twice.
    return inside.groupBy(F.col("_zone").alias(key)).agg(
        F.sum("t").alias(TARGET),
        F.sum("c").alias("x2_commerce_restaurant_count"),
        F.sum("s").alias("x3_transport_station_count"),
    )


def assemble_master(zone_table: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Left-join every per-zone part onto the zones; missing values become 0; fixed column types."""
    out = zone_table
    for p in parts:
        out = out.join(p, ZONE_KEY, "left")
    cols = [F.col(ZONE_KEY), F.col(ZONE_NAME)]
    for c in [TARGET] + FEATURES:
        if c in COUNT_COLUMNS:
            cols.append(F.bround(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).cast("long").alias(c))
        else:
            cols.append(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0)).alias(c))
    extra = [c for c in zone_table.columns if c not in (ZONE_KEY, ZONE_NAME)]
    return out.select(*cols, *extra)


def master_frame(spark: SparkSession, data_dir: str, prefix: str = zones.DEFAULT_PREFIX,
                 with_outline: bool = True) -> DataFrame:
    """Build (lazily, apart from the zone set validation) the master table with zone outlines."""
    tract_layer = common.tracts(spark, data_dir)
    layer = zones.zone_region_layer(tract_layer, prefix)
    zs = zones.build_zones(tract_layer, prefix, with_outline=with_outline, edges=layer.edges)
    pts = point_counts(common.points(spark, data_dir, selection.POINT_QUERIES), layer)
    green = spatial.clip_polygon_areas(common.green_layer(spark, data_dir), "green_id", "geometry", layer)
    green = green.groupBy(F.col("region").alias(ZONE_KEY)).agg(F.sum("area_m2").alias("x4_green_area_m2"))
    roads = spatial.clip_lines(common.roads(spark, data_dir), layer, "geometry", ["area_name", "osm_id"])
    roads = roads.groupBy(F.col("region").alias(ZONE_KEY)).agg(F.sum("length_km").alias("x5_road_length_km"))
    pop = tables.zone_population(common.raw(spark, data_dir, "census_population"), prefix)
    ter = tables.zone_terrace_surface(common.raw(spark, data_dir, "terrace_permits"))
    sch = tables.zone_school_count(common.raw(spark, data_dir, "school_rolls"), prefix)
    zone_table = zs.select(ZONE_KEY, ZONE_NAME, *(["geometry"] if with_outline else []))
    return assemble_master(zone_table, [pts, pop, green, roads, ter, sch])


def build_master(spark: SparkSession, data_dir: str, prefix: str = zones.DEFAULT_PREFIX) -> DataFrame:
    """Build the master table, write it (with outlines, overwriting) and return it read back."""
    master = master_frame(spark, data_dir, prefix)
    written = common.write_table(master, data_dir, "master")
    return with_srid(written, "geometry", WGS84).orderBy(ZONE_KEY)


def build_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone target and seven features from all seven raw tables."""
    return build_master(spark, data_dir).select(*MASTER_COLUMNS)


class FeatureError(ValueError):
    """A model input is missing or not a number."""


def validate_features(master: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fail unless every target and feature value is present and numeric; return the projection."""
    columns = columns or [TARGET] + FEATURES
    bad = master.agg(
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in columns]
    ).first()
    broken = {c: bad[c] for c in columns if bad[c]}
    if broken:
        raise FeatureError(f"non-numeric or missing model inputs: {broken}")
    return master.select(ZONE_KEY, ZONE_NAME, *columns)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and features of the master table, validated for modelling."""
    return validate_features(build_master(spark, data_dir)).orderBy(ZONE_KEY)


def write_master_csv(master: DataFrame, path: str) -> None:
    """Export the master table (without outlines) as UTF-8 delimited text with a header."""
    master.select(*MASTER_COLUMNS).write.mode("overwrite").options(**common.CSV_EXPORT).csv(path)


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Re-read an exported master table: the zone key stays text, left-padded to 2; types restored.

    Every column is read as text first so nothing is inferred; a byte-order mark before the
    header is ignored.
    """
    raw = spark.read.options(**common.CSV_EXPORT).csv(path)
    raw = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    cols = []
    for f in MASTER_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == ZONE_KEY:
            cols.append(pad_code(c, 2).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def reload_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master table as delimited text, then read it back with its zone key restored."""
    master = build_master(spark, data_dir)
    path = f"{data_output_root(spark, data_dir)}/master_csv"
    write_master_csv(master, path)
    return read_master_csv(spark, path).orderBy(ZONE_KEY)
