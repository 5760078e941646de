import duckdb
import pytest
from pyspark.sql import functions as F

from zonegap.operators import landing, selection, tables
from zonegap.plans import layers

ORACLES = {
    "zone_population": tables.ZONE_POPULATION_SQL,
    "zone_terrace_surface": tables.ZONE_TERRACE_SURFACE_SQL,
    "zone_school_count": tables.ZONE_SCHOOL_COUNT_SQL,
    "zone_codes_normalized": tables.ZONE_CODES_NORMALIZED_SQL,
    "dedup_first": landing.DEDUP_FIRST_SQL,
    "target_points": selection.TARGET_POINTS_SQL,
    "commerce_points": selection.COMMERCE_POINTS_SQL,
    "transport_points": selection.TRANSPORT_POINTS_SQL,
    "road_ways": selection.ROAD_WAYS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["census_population", "terrace_permits", "school_rolls", "osm_nodes", "osm_ways"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(ORACLES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(layers, name)(spark, d).collect()), key=repr)
    assert got == expected


def test_terrace_cases(spark):
    rows = [(1, "75011", "2", "3"), (2, "11", "1,5", "4"), (3, "x", "1", "1"), (4, "92012", "1", "2"), (5, "75311.0", "2", "2")]
    df = spark.createDataFrame(rows, "permit_id long, arrondissement string, longueur string, largeur string")
    got = {r[0]: r[1] for r in tables.zone_terrace_surface(df).collect()}
    assert got == {"11": 10.0, "12": 2.0}


def test_school_latest_year_per_file(spark):
    rows = [("f1", "2022", "75101"), ("f1", "2023", "75102"), ("f1", "2023", "7501"), ("f2", "2022", "75103"),
            ("f3", "2024", "93001"), ("f3", "2023", "75104"), ("f2", None, "75105"), ("f1", "2023", None)]
    df = spark.createDataFrame(rows, "source_file string, annee_scol string, arr_insee string")
    got = {r[0]: r[1] for r in tables.zone_school_count(df).collect()}
    assert got == {"02": 1, "01": 1, "03": 1}


def test_population_prefix_and_padding(spark):
    rows = [("7501", 5.0), ("75101", 2.0), ("75101", 2.0), ("75102", float("nan")), ("10101", 9.0), ("75103", None)]
    df = spark.createDataFrame(rows, "COM string, P22_POP double")
    got = {r[0]: r[1] for r in tables.zone_population(df).collect()}
    assert got == {"01": 4.0, "02": 0.0, "03": 0.0}


def test_land_map_points_dedup_rules(spark):
    # Made-up fetched rows: two fetches of one area; the older one is re-delivered after the newer.
    schema = ("area_name string, query_name string, fetched_at timestamp, elem_pos int, osm_type string, osm_id long, "
              "lat double, lon double, center struct<lat:double,lon:double>, tags map<string,string>")
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        ("A", "waste_basket", t1, 0, "node", 9, 1.0, 1.0, None, {"amenity": "waste_basket"}),
        ("A", "waste_basket", t2, 0, "node", 1, None, None, None, {"amenity": "waste_basket"}),
        ("A", "waste_basket", t2, 1, "node", 1, 2.0, 2.0, None, {"amenity": "waste_basket", "name": "a"}),
        ("A", "waste_basket", t2, 2, "node", 1, 3.0, 3.0, None, {"amenity": "waste_basket", "name": "b"}),
        ("A", "waste_basket", t2, 3, "way", 1, 5.0, None, (4.0, 4.5), {"amenity": "waste_basket"}),
        ("A", "waste_basket", t2, 4, "relation", 1, None, 7.0, (6.0, 6.5), {"amenity": "waste_basket"}),
        ("A", "waste_basket", t2, 5, "relation", 2, float("nan"), 7.0, None, {"amenity": "waste_basket"}),
        ("A", "waste_basket", t1, 0, "node", 9, 1.0, 1.0, None, {"amenity": "waste_basket"}),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {(r["osm_type"], r["osm_id"]): (r["name"], r["lat"], r["lon"]) for r in landing.land_map_points(df).collect()}
    # A half-present own pair is replaced whole by the centre, whichever half is missing.
    assert got == {("node", 1): ("a", 2.0, 2.0), ("way", 1): (None, 4.0, 4.5), ("relation", 1): (None, 6.0, 6.5)}
