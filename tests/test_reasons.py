"""Why raw rows are left out: one made-up row for each reason, and totals that agree with the master table."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from zonegap.functions.geometry import polygon_from_geojson
from zonegap.operators import reasons, spatial
from zonegap.plans import master, reconcile
from zonegap.sources.schemas import RAW_SCHEMAS

OLD, NEW = datetime(2026, 1, 1), datetime(2026, 2, 1)


def square(x, y, side):
    return json.dumps({"type": "Polygon", "coordinates": [[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]})


@pytest.fixture(scope="module")
def zone(spark):
    shape = spark.createDataFrame([("01", square(2.0, 48.0, 0.01))], "code string, text string")
    return spatial.RegionLayer.from_polygons(shape.withColumn("g", polygon_from_geojson(F.col("text"))), "code", "g")


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame([("01",), ("11",)], "arrondissement_code string")


def found(spark, name, rows, judge):
    """The rows of a raw table with their reasons; no column is lost."""
    raw = spark.createDataFrame(rows, RAW_SCHEMAS[name])
    judged = judge(raw)
    assert sorted(judged.columns) == sorted([*raw.columns, "reason"])
    return judged


def node(n, lat=48.005, lon=2.005, tags={"amenity": "waste_basket"}, query="waste_basket", at=NEW, pos=None, center=None):
    return ("A", query, at, n if pos is None else pos, "node", n, lat, lon, center, tags, 1, NEW)


def test_points(spark, zone):
    rows = [
        node(1), node(1), node(1, at=OLD), node(1, pos=9), node(2, lat=None), node(3, lat=None, center=(48.001, 2.001)),
        node(4, tags=None), node(5, tags={"shop": "bakery"}), node(6, tags={"shop": "bakery"}, query="commerce"),
        node(7, lon=3.0), node(8, lon=2.0), node(9, lat=float("nan"), at=OLD),
    ]
    judged = found(spark, "osm_nodes", rows, lambda t: reasons.point_reasons(t, zone))
    got = sorted((r.osm_id, r.reason) for r in judged.collect())
    assert got == [
        (1, "repeated"), (1, "repeated"), (1, "superseded"), (1, "used"), (2, "no_geometry"), (3, "used"), (4, "excluded"),
        (5, "excluded"), (6, "used"), (7, "outside"), (8, "outside"), (9, "superseded")]


def test_roads(spark, zone):
    def way(n, xs, highway="residential", at=NEW, kind="way"):
        line = None if xs is None else [{"lat": 48.005, "lon": x} for x in xs]
        return ("A", "roads", at, n, kind, n, line, {"highway": highway}, 1, NEW)

    rows = [way(1, [2.001, 2.002]), way(1, [2.001, 2.002]), way(2, [2.001]), way(3, None), way(4, [2.001, 2.002], "footway"),
            way(5, [3.0, 3.1]), way(6, [1.9, 2.001]), way(7, [2.001, 2.002], at=OLD), way(1, [2.001, 2.002], kind="relation")]
    judged = found(spark, "osm_ways", rows, lambda t: reasons.road_reasons(t, zone))
    assert sorted((r.osm_id, r.osm_type, r.reason) for r in judged.collect()) == [
        (1, "relation", "excluded"), (1, "way", "repeated"), (1, "way", "used"), (2, "way", "no_geometry"), (3, "way", "no_geometry"),
        (4, "way", "excluded"), (5, "way", "outside"), (6, "way", "used"), (7, "way", "superseded")]


def test_green_spaces_sharing_an_id(spark, zone):
    inside, away = square(2.001, 48.001, 0.001), square(5.0, 48.0, 0.001)
    empty = '{"type": "Polygon", "coordinates": []}'
    named = [(1, "a", "Square", inside), (1, "b", "Square", away), (1, "c", "JARDINIÈRE", inside),
             (2, "d", None, None), (2, "e", None, empty), (3, "f", None, inside)]
    records = [dict(zip(("green_id", "nom_ev", "categorie", "geom"), r)) for r in named]
    rows = [tuple(r.get(f) for f in RAW_SCHEMAS["green_spaces"].fieldNames()) for r in records]
    judged = found(spark, "green_spaces", rows, lambda t: reasons.green_reasons(t, zone))
    assert {r.nom_ev: r.reason for r in judged.collect()} == {
        "a": "used", "b": "outside", "c": "excluded", "d": "no_geometry", "e": "no_geometry", "f": "used"}


def test_city_tables(spark, codes):
    def judged(name, column, values, judge):
        schema = RAW_SCHEMAS[name]
        rows = [tuple(v.get(f) for f in schema.fieldNames()) for v in values]
        return [(r[column], r["reason"]) for r in judge(spark.createDataFrame(rows, schema).coalesce(1)).collect()]

    people = [("a", "75101", 3.0), ("b", "75199", 3.0), ("c", "92001", 3.0), ("d", "75111", None), ("e", "75111", float("nan")), ("f", None, 1.0)]
    census = judged("census_population", "IRIS", [dict(IRIS=i, COM=c, P22_POP=p) for i, c, p in people], lambda t: reasons.census_reasons(t, codes))
    assert sorted(census) == [("a", "used"), ("b", "outside"), ("c", "outside"), ("d", "no_value"), ("e", "no_value"), ("f", "no_code")]

    typed = [(1, "75111.0", "2", "3.5"), (2, "11", "2,5", "1"), (3, "here", "1", "1"), (4, None, "1", "1"), (5, "75112", "1", "1"), (6, "1", None, "1")]
    permits = [dict(permit_id=i, arrondissement=a, longueur=x, largeur=y) for i, a, x, y in typed]
    assert sorted(judged("terrace_permits", "permit_id", permits, lambda t: reasons.terrace_reasons(t, codes))) == [
        (1, "used"), (2, "no_value"), (3, "no_code"), (4, "no_code"), (5, "outside"), (6, "no_value")]

    years = [("a", "2024-2025", "75111"), ("b", "2023-2024", "75111"), ("c", None, "75111"), ("d", "2024-2025", None), ("e", "2024-2025", "11")]
    rolls = [dict(source_file="x", uai=u, annee_scol=y, arr_insee=a) for u, y, a in years]
    assert sorted(judged("school_rolls", "uai", rolls, lambda t: reasons.school_reasons(t, codes))) == [
        ("a", "used"), ("b", "superseded"), ("c", "no_period"), ("d", "no_code"), ("e", "outside")]


def test_every_row_is_accounted_for(spark, sf0001):
    counts = {(r.source, r.reason): r.row_count for r in reconcile.reconcile_raw_inputs(spark, sf0001).collect()}
    for source in {s for s, _ in counts}:
        assert sum(n for (s, _), n in counts.items() if s == source) == spark.read.parquet(f"{sf0001}/{source}.parquet").count()
    sums = master.build_master_table(spark, sf0001).agg(
        F.sum(F.expr("y_bin_count + x2_commerce_restaurant_count + x3_transport_station_count")), F.sum("x7_school_count")).first()
    assert tuple(sums) == (counts["osm_nodes", "used"], counts["school_rolls", "used"])
