"""Element selections: which landed points and lines count as targets, commerce, transport, roads.

Tag values are matched exactly: 'Restaurant', 'cafe;bar' or 'primary_link' do not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonegap.operators.landing import LANDED_LINES_SQL, LANDED_POINTS_SQL

# Amenity that is the modelled target.
TARGET_AMENITY = "waste_basket"
# Names of the fetch queries holding the target, commerce and transport points.
TARGET_QUERY = "waste_basket"
COMMERCE_QUERY = "commerce"
TRANSPORT_QUERY = "transport"
POINT_QUERIES = [TARGET_QUERY, COMMERCE_QUERY, TRANSPORT_QUERY]
# Amenity values counted as restaurants and bars, beside any shop.
COMMERCE_AMENITIES = ["restaurant", "fast_food", "cafe", "bar", "pub"]
# Railway values counted as stations, beside public_transport=station and amenity=bus_station.
STATION_RAILWAYS = ["station", "halt", "tram_stop"]
# Highway values counted as drivable or street-type roads.
ROAD_HIGHWAYS = [
    "motorway", "trunk", "primary", "secondary", "tertiary", "unclassified", "residential",
    "living_street", "service", "pedestrian",
]


def is_target(amenity: str = TARGET_AMENITY) -> Column:
    return F.coalesce(F.col("amenity") == amenity, F.lit(False))


def is_commerce() -> Column:
    return F.col("shop").isNotNull() | F.coalesce(F.col("amenity").isin(COMMERCE_AMENITIES), F.lit(False))


def is_transport() -> Column:
    return (
        F.coalesce(F.col("railway").isin(STATION_RAILWAYS), F.lit(False))
        | F.coalesce(F.col("public_transport") == "station", F.lit(False))
        | F.coalesce(F.col("amenity") == "bus_station", F.lit(False))
    )


def is_counted_point() -> Column:
    """Whether a point is a target, a commerce or a station in the fetch made for it."""
    query = F.col("query_name")
    return (
        ((query == TARGET_QUERY) & is_target())
        | ((query == COMMERCE_QUERY) & is_commerce())
        | ((query == TRANSPORT_QUERY) & is_transport())
    )


def is_road() -> Column:
    return (F.col("osm_type") == "way") & F.coalesce(F.col("highway").isin(ROAD_HIGHWAYS), F.lit(False))


def target_points(points: DataFrame, query: str = TARGET_QUERY, amenity: str = TARGET_AMENITY) -> DataFrame:
    return points.where((F.col("query_name") == query) & is_target(amenity))


def commerce_points(points: DataFrame, query: str = COMMERCE_QUERY) -> DataFrame:
    return points.where((F.col("query_name") == query) & is_commerce())


def transport_points(points: DataFrame, query: str = TRANSPORT_QUERY) -> DataFrame:
    return points.where((F.col("query_name") == query) & is_transport())


def road_ways(lines: DataFrame) -> DataFrame:
    return lines.where(is_road())


def _quoted(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


# Reference SQL (DuckDB dialect) for each selection, over the landed layers above.
TARGET_POINTS_SQL = f"""
WITH landed AS ({LANDED_POINTS_SQL})
SELECT area_name, osm_type, osm_id, lat, lon FROM landed
WHERE query_name = '{TARGET_QUERY}' AND amenity = '{TARGET_AMENITY}'
"""

COMMERCE_POINTS_SQL = f"""
WITH landed AS ({LANDED_POINTS_SQL})
SELECT area_name, osm_type, osm_id, shop, amenity, lat, lon FROM landed
WHERE query_name = '{COMMERCE_QUERY}' AND (shop IS NOT NULL OR amenity IN ({_quoted(COMMERCE_AMENITIES)}))
"""

TRANSPORT_POINTS_SQL = f"""
WITH landed AS ({LANDED_POINTS_SQL})
SELECT area_name, osm_type, osm_id, railway, public_transport, lat, lon FROM landed
WHERE query_name = '{TRANSPORT_QUERY}'
  AND (railway IN ({_quoted(STATION_RAILWAYS)}) OR public_transport = 'station' OR amenity = 'bus_station')
"""

ROAD_WAYS_SQL = f"""
WITH landed AS ({LANDED_LINES_SQL})
SELECT area_name, osm_id, highway FROM landed
WHERE osm_type = 'way' AND highway IN ({_quoted(ROAD_HIGHWAYS)})
"""
