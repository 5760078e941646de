"""Jobs that land the raw map, tract and city tables as layers and aggregate them per zone.

Every job takes the Spark session and the folder holding the raw tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.functions.geometry import (
    LAMBERT93,
    WGS84,
    line_length,
    project_line,
    reproject_layer as reproject,
    with_srid,
)
from zonegap.operators import landing, selection, spatial, tables, zones
from zonegap.plans import common
from zonegap.sources.catalog import Source, read_source
from zonegap.sources.schemas import BIN_INVENTORY
from zonegap.sources.catalog import catalog_scan as scan_catalog

ZONE_KEY = zones.ZONE_KEY
POINT_KEYS = ["area_name", "query_name", "osm_type", "osm_id"]


def land_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated point layer of the latest fetches, written as a table (overwriting)."""
    layer = common.points(spark, data_dir)
    return common.write_table(layer, data_dir, "map_points")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First occurrence of each element in every fetched response."""
    return landing.dedup_first(common.raw(spark, data_dir, "osm_nodes"))


def target_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed waste-basket points."""
    pts = selection.target_points(common.points(spark, data_dir, [selection.TARGET_QUERY]))
    return pts.select("area_name", "osm_type", "osm_id", "lat", "lon")


def commerce_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed shops, restaurants, cafés and bars."""
    pts = selection.commerce_points(common.points(spark, data_dir, [selection.COMMERCE_QUERY]))
    return pts.select("area_name", "osm_type", "osm_id", "shop", "amenity", "lat", "lon")


def transport_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed public transport stations."""
    pts = selection.transport_points(common.points(spark, data_dir, [selection.TRANSPORT_QUERY]))
    return pts.select("area_name", "osm_type", "osm_id", "railway", "public_transport", "lat", "lon")


def land_road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated road line layer, written with its (lon, lat) vertex lists."""
    layer = with_srid(common.lines(spark, data_dir), "geometry", WGS84)
    written = common.write_table(layer, data_dir, "road_lines")
    return written.select(
        "area_name", "osm_type", "osm_id", "highway", "name", "tags_json", "n_vertices", "length_deg"
    )


def road_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ways with a drivable or street-type highway value."""
    return common.roads(spark, data_dir).select("area_name", "osm_id", "highway")


def land_tract_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract outlines parsed into polygons (written with their reference system), with their measures."""
    layer = common.tracts(spark, data_dir)
    written = common.write_table(layer, data_dir, "tract_layer")
    written = with_srid(written, "geometry", WGS84)
    return zones.tract_measures(written)


def reproject_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tract vertex projected to Lambert-93, one row per vertex in ring order."""
    layer = reproject(common.tracts(spark, data_dir), "geometry", LAMBERT93)
    parts = layer.select("code_iris", F.posexplode("geometry").alias("part_idx", "part"))
    rings = parts.select("code_iris", "part_idx", F.posexplode("part").alias("ring_idx", "ring"))
    verts = rings.select(
        "code_iris", "part_idx", "ring_idx", F.posexplode("ring").alias("vertex_idx", "p")
    )
    return verts.select(
        "code_iris",
        F.col("part_idx").cast("int"),
        F.col("ring_idx").cast("int"),
        F.col("vertex_idx").cast("int"),
        F.col("p.x").alias("x_m"),
        F.col("p.y").alias("y_m"),
    )


def build_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones dissolved from tracts, validated, written with outlines; sorted by zone code."""
    zs = zones.build_zones(common.tracts(spark, data_dir))
    written = common.write_table(zs, data_dir, "zones")
    return written.select(
        ZONE_KEY, zones.ZONE_NAME, "code_insee", "n_tracts", "area_m2"
    ).orderBy(ZONE_KEY)


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the expected zone set; empty when the zones are valid."""
    return zones.zone_violations(common.tracts(spark, data_dir))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted centroid of each zone and (NULL code) of the whole city, in degrees."""
    layer = common.zone_layer(spark, data_dir)
    c = zones.centroids(layer.edges)
    return c.select(F.col("k").alias(ZONE_KEY), F.col("cx").alias("centroid_lon"), F.col("cy").alias("centroid_lat"))


def measure_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lambert-93 length of every landed line and area of every green polygon."""
    lines = common.lines(spark, data_dir).select(
        "area_name", "osm_id", project_line(F.col("geometry"), LAMBERT93, WGS84).alias("proj")
    )
    roads = lines.select(
        F.lit("roads").alias("layer"),
        "area_name",
        F.col("osm_id").alias("id"),
        (line_length(F.col("proj")) / 1000.0).alias("length_km"),
        F.lit(None).cast("double").alias("area_m2"),
    )
    green = common.green_layer(spark, data_dir).select(
        F.lit("green").alias("layer"),
        F.lit(None).cast("string").alias("area_name"),
        F.col("green_id").alias("id"),
        F.lit(None).cast("double").alias("length_km"),
        "area_m2",
    )
    return roads.unionByName(green)


def point_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed point with the zone that strictly contains it (NULL on a border or outside)."""
    pts = common.points(spark, data_dir)
    out = spatial.point_in_regions(pts, common.zone_layer(spark, data_dir), "lon", "lat", ZONE_KEY)
    return out.select(*POINT_KEYS, ZONE_KEY)


def restrict_to_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed points strictly inside the city (the union of its zones); inner borders stay inside."""
    pts = common.points(spark, data_dir)
    layer = common.zone_layer(spark, data_dir)
    city = spatial.RegionLayer(spatial.dissolve_edges(layer.edges.withColumn("k", F.lit("city"))).persist())
    out = spatial.point_in_regions(pts, city, "lon", "lat", "_area")
    return out.where(F.col("_area").isNotNull()).select(*POINT_KEYS, "lat", "lon")


def zone_target_counts(spark: SparkSession, data_dir: str, layer: spatial.RegionLayer | None = None) -> DataFrame:
    pts = selection.target_points(common.points(spark, data_dir, [selection.TARGET_QUERY]))
    layer = layer or common.zone_layer(spark, data_dir)
    inside = spatial.point_in_regions(pts, layer, "lon", "lat", "_zone")
    return common.zone_counts(inside, "_zone", "target_count")


def zone_point_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target points strictly inside each zone; zones without points are absent."""
    return zone_target_counts(spark, data_dir)


def zone_coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped targets of each zone against the city's own inventory, to tell mapping gaps from true scarcity.

    A zone has a mapping gap if a smaller share of its known targets is mapped than in the whole city, and
    true scarcity if it has fewer known targets per km2. Zones without an inventory have no flags.
    """
    zs = zones.build_zones(common.tracts(spark, data_dir)).select(ZONE_KEY, "code_insee", (F.col("area_m2") / 1e6).alias("km2"))
    source = Source("bin_inventory", "bin_inventory.parquet", "parquet", BIN_INVENTORY)
    counted = read_source(spark, source.name, data_dir, {source.name: source}).where("bins is not null")
    known = counted.groupBy("code_insee").agg(F.sum("bins").cast("long").alias("known_total"))
    table = (
        zs.join(zone_target_counts(spark, data_dir), ZONE_KEY, "left")
        .join(known, "code_insee", "left")
        .withColumn("observed_count", F.coalesce("target_count", F.lit(0)).cast("long"))
        .persist()
    )
    city = table.where("known_total is not null").agg(F.sum("observed_count"), F.sum("known_total"), F.sum("km2")).first()
    observed, total, km2 = (float(v or 0) for v in city)
    coverage = F.try_divide(F.col("observed_count").cast("double"), F.col("known_total").cast("double"))
    density = F.try_divide(F.col("known_total").cast("double"), F.col("km2"))
    return table.select(
        ZONE_KEY,
        "observed_count",
        "known_total",
        (F.col("known_total") - F.col("observed_count")).alias("missing_count"),
        coverage.alias("coverage"),
        density.alias("known_density"),
        (coverage < F.lit(observed / total if total else None)).alias("mapping_gap"),
        (density < F.lit(total / km2 if km2 else None)).alias("true_scarcity"),
    ).orderBy(ZONE_KEY)


def clip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road kilometres of each road line inside (or on the border of) each zone."""
    roads = common.roads(spark, data_dir)
    out = spatial.clip_lines(roads, common.zone_layer(spark, data_dir), "geometry", ["area_name", "osm_id"])
    return out.select("area_name", "osm_id", F.col("region").alias(ZONE_KEY), "length_km")


def zone_line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road kilometres per zone; border stretches count for both zones."""
    pieces = clip_lines(spark, data_dir)
    return pieces.groupBy(ZONE_KEY).agg(F.sum("length_km").alias("x5_road_length_km"))


def clean_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green-space outlines with invalid polygons repaired and null or empty ones dropped."""
    from zonegap.operators.polygons import clean_polygons as clean

    green = common.raw(spark, data_dir, "green_spaces")
    out = clean(green.where(F.col("geom").isNotNull()), "geom")
    from zonegap.functions.geometry import polygon_area, project_polygon

    area = polygon_area(project_polygon(F.col("geometry"), LAMBERT93, WGS84))
    return out.select("green_id", "repaired", F.size("geometry").alias("n_parts"), area.alias("area_m2"))


def green_space_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green-space polygons without planters and decorations, written as a layer."""
    layer = common.green_layer(spark, data_dir)
    written = common.write_table(layer, data_dir, "green_layer")
    return written.select("green_id", "categorie", "type_ev", "repaired", "area_m2")


def clip_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of each green polygon's intersection with each zone."""
    green = common.green_layer(spark, data_dir)
    out = spatial.clip_polygon_areas(green, "green_id", "geometry", common.zone_layer(spark, data_dir))
    return out.select("green_id", F.col("region").alias(ZONE_KEY), "area_m2")


def zone_polygon_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green area per zone; overlapping polygons each count in full."""
    shares = clip_polygons(spark, data_dir)
    return shares.groupBy(ZONE_KEY).agg(F.sum("area_m2").alias("x4_green_area_m2"))


def zone_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.zone_population(common.raw(spark, data_dir, "census_population"))


def zone_terrace_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.zone_terrace_surface(common.raw(spark, data_dir, "terrace_permits"))


def zone_school_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.zone_school_count(common.raw(spark, data_dir, "school_rolls"))


def zone_codes_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.zone_codes_normalized(
        common.raw(spark, data_dir, "census_population"),
        common.raw(spark, data_dir, "terrace_permits"),
        common.raw(spark, data_dir, "school_rolls"),
    )


def key_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone codes each source produces that are no zone ('extra'), and zones it lacks ('absent')."""
    zs = zones.build_zones(common.tracts(spark, data_dir), with_outline=False)
    observed = {
        "population": zone_population(spark, data_dir),
        "terraces": zone_terrace_surface(spark, data_dir),
        "schools": zone_school_count(spark, data_dir),
        "target": zone_point_count(spark, data_dir),
    }
    return tables.key_set_diff(zs, observed)


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named source resolved and read: path, format, column and row counts."""
    return scan_catalog(spark, data_dir)
