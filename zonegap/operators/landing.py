"""Landing fetched map elements as deduplicated point and line layers.

Every named area and query is fetched repeatedly, so elements recur across fetches, inside one
response, and as late exact copies. A landed layer keeps, per (area, query), only the latest fetch,
and inside it the first occurrence of each (osm_type, osm_id) in file order. Older fetches and
re-deliveries therefore never change the result.

The latest fetch per (area, query) is a tiny aggregate (one row per pair, map-side combined). It is
joined back with a broadcast when its counted size is small, else by a shuffle on the pair where
adaptive execution splits a hot area. The first-occurrence step groups by element, a fine key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonegap.functions.geometry import line_from_latlon, line_length
from zonegap.functions.text import tag, tags_json

BROADCAST_MAX_ROWS = 1_000_000
POINT_TAGS = ["amenity", "shop", "railway", "public_transport", "name"]


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def coordinates() -> tuple[Column, Column]:
    """Own (lat, lon) of an element when both are present, else both from ``center``."""
    own = _present(F.col("lat")) & _present(F.col("lon"))
    return F.when(own, F.col("lat")).otherwise(F.col("center.lat")), F.when(own, F.col("lon")).otherwise(F.col("center.lon"))


def located(lat: str = "lat", lon: str = "lon") -> Column:
    return _present(F.col(lat)) & _present(F.col(lon))


def resolve_coordinates(df: DataFrame) -> DataFrame:
    """Elements at their resolved coordinates; rows still lacking one are dropped."""
    lat, lon = coordinates()
    # Both columns are replaced together: the second test must still see the original lat.
    return df.withColumns({"lat": lat, "lon": lon}).where(located())


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join to a side derived by aggregation; broadcast it only when its counted size is small."""
    small = small.persist()
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def latest_fetch(df: DataFrame, group: list[str]) -> DataFrame:
    """Rows of the latest fetched_at per group."""
    latest = df.groupBy(*group).agg(F.max("fetched_at").alias("fetched_at"))
    return join_small(df, latest, group + ["fetched_at"], "left_semi")


def first_in_file_order(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the row with the least elem_pos (exact copies collapse)."""
    packed = F.struct(*[F.col(c) for c in value_cols])
    agg = df.groupBy(*keys).agg(F.min_by(packed, F.col("elem_pos")).alias("r"))
    return agg.select(*keys, *[F.col(f"r.{c}").alias(c) for c in value_cols])


def dedup_first(nodes: DataFrame) -> DataFrame:
    """First occurrence of each element in every fetched response, after dropping rows without coordinates.

    Key: (area_name, query_name, fetched_at, osm_type, osm_id); a node and a way with the same
    number are different elements.
    """
    resolved = resolve_coordinates(nodes.select("area_name", "query_name", "fetched_at", "elem_pos",
                                                "osm_type", "osm_id", "lat", "lon", "center", "version"))
    keys = ["area_name", "query_name", "fetched_at", "osm_type", "osm_id"]
    return first_in_file_order(resolved, keys, ["elem_pos", "version"])


def land_map_points(nodes: DataFrame) -> DataFrame:
    """Deduplicated point layer of the latest fetch per (area, query), with extracted tags.

    Columns: area_name, query_name, osm_type, osm_id, amenity, shop, railway, public_transport,
    name, tags_json, lat, lon.
    """
    cols = ["area_name", "query_name", "fetched_at", "elem_pos", "osm_type", "osm_id", "lat", "lon", "center", "tags"]
    latest = latest_fetch(nodes.select(*cols), ["area_name", "query_name"])
    resolved = resolve_coordinates(latest)
    keys = ["area_name", "query_name", "osm_type", "osm_id"]
    first = first_in_file_order(resolved, keys, ["elem_pos", "lat", "lon", "tags"])
    return first.select(
        *keys,
        *[tag(F.col("tags"), k).alias(k) for k in POINT_TAGS],
        tags_json(F.col("tags")).alias("tags_json"),
        "lat",
        "lon",
    )


def land_road_lines(ways: DataFrame) -> DataFrame:
    """Deduplicated line layer of the latest fetch per area.

    Rows whose vertex list is NULL or shorter than 2 are dropped before deduplication. The line
    is kept as (lon, lat) points in ``geometry``; ``length_deg`` sums segment lengths as stored.
    """
    cols = ["area_name", "query_name", "fetched_at", "elem_pos", "osm_type", "osm_id", "geometry", "tags"]
    latest = latest_fetch(ways.select(*cols), ["area_name"])
    usable = latest.where(F.col("geometry").isNotNull() & (F.size("geometry") >= 2))
    keys = ["area_name", "osm_type", "osm_id"]
    first = first_in_file_order(usable, keys, ["elem_pos", "geometry", "tags"])
    line = line_from_latlon(F.col("geometry"))
    return first.select(
        *keys,
        tag(F.col("tags"), "highway").alias("highway"),
        tag(F.col("tags"), "name").alias("name"),
        tags_json(F.col("tags")).alias("tags_json"),
        F.size("geometry").alias("n_vertices"),
        line.alias("geometry"),
    ).withColumn("length_deg", line_length(F.col("geometry")))


# Reference SQL (DuckDB dialect) for the first occurrence of each element in every response.
DEDUP_FIRST_SQL = """
WITH resolved AS (
  SELECT *,
         (lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)) AS own,
         (center.lat IS NOT NULL AND NOT isnan(center.lat) AND center.lon IS NOT NULL
          AND NOT isnan(center.lon)) AS from_center
  FROM osm_nodes
)
SELECT area_name, query_name, fetched_at, osm_type, osm_id,
       min(elem_pos) AS elem_pos, arg_min(version, elem_pos) AS version
FROM resolved
WHERE own OR from_center
GROUP BY area_name, query_name, fetched_at, osm_type, osm_id
"""


# Reference SQL (DuckDB dialect) for the landed point layer without its tag columns: the latest
# fetch per (area, query), coordinates resolved, first occurrence of each element in file order.
LANDED_POINTS_SQL = """
WITH latest AS (
  SELECT * FROM osm_nodes
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY area_name, query_name)
), resolved AS (
  SELECT area_name, query_name, osm_type, osm_id, elem_pos, tags,
         CASE WHEN own THEN lat ELSE center.lat END AS lat,
         CASE WHEN own THEN lon ELSE center.lon END AS lon
  FROM (SELECT *, (lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)) AS own
        FROM latest)
)
SELECT area_name, query_name, osm_type, osm_id,
       map_extract_value(arg_min_null(tags, elem_pos), 'amenity') AS amenity,
       map_extract_value(arg_min_null(tags, elem_pos), 'shop') AS shop,
       map_extract_value(arg_min_null(tags, elem_pos), 'railway') AS railway,
       map_extract_value(arg_min_null(tags, elem_pos), 'public_transport') AS public_transport,
       arg_min(lat, elem_pos) AS lat, arg_min(lon, elem_pos) AS lon
FROM resolved
WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
GROUP BY area_name, query_name, osm_type, osm_id
"""

# Reference SQL (DuckDB dialect) for the landed line layer's keys and highway tag: the latest fetch
# per area, lines of at least two vertices, first occurrence of each element in file order.
LANDED_LINES_SQL = """
WITH latest AS (
  SELECT * FROM osm_ways
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY area_name)
)
SELECT area_name, osm_type, osm_id, map_extract_value(arg_min_null(tags, elem_pos), 'highway') AS highway
FROM latest
WHERE geometry IS NOT NULL AND len(geometry) >= 2
GROUP BY area_name, osm_type, osm_id
"""
