"""Jobs on a made-up town: 20 square zones in five columns and four rows, each of a west and an east tract."""

import datetime
import json
import math

import pytest
from pyspark.sql import functions as F

from zonegap.functions.geometry import LAMBERT93, WGS84, polygon_area, polygon_from_geojson, project_polygon
from zonegap.operators import spatial, zones
from zonegap.plans import layers, master
from zonegap.sources.schemas import RAW_SCHEMAS

X0, Y0, W = 2.25, 48.75, 0.015625  # a power of two, so that tract corners are exact
FETCHED = datetime.datetime(2024, 5, 1)


def corner(zone):
    return X0 + (zone - 1) % 5 * W, Y0 + (zone - 1) // 5 * W


def box(x, y, w, h):
    return json.dumps({"type": "Polygon", "coordinates": [[[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]]})


def point(n, query, tags, x, y):
    return ("town", query, FETCHED, n, "node", n, y, x, None, tags, 1, FETCHED)


def town_rows():
    bin_, shop = {"amenity": "waste_basket"}, {"shop": "bakery"}
    x1, y1 = corner(1)
    x7, y7 = corner(7)
    places = [
        ("waste_basket", bin_, x1 + W / 4, y1 + W / 4), ("waste_basket", bin_, x1 + W / 8, y1 + W / 2),
        ("waste_basket", bin_, x1 + W / 2, y1 + W / 4),  # between the tracts of zone 1
        ("waste_basket", bin_, x1 + W, y1 + W / 4),  # between zones 1 and 2
        ("waste_basket", bin_, x1 - W, y1 + W / 4),  # outside the town
        ("waste_basket", bin_, x7 + 0.75 * W, y7 + W / 4),
        ("commerce", shop, x7 + W / 4, y7 + W / 4),
    ]
    tracts = [(f"751{z:02}010{side + 1}", f"751{z:02}", f"Zone {z}", "t", "A" if z == 20 else "H",
               box(corner(z)[0] + side * W / 2, corner(z)[1], W / 2, W)) for z in range(1, 21) for side in (0, 1)]
    road = [{"lat": y7 + W / 2, "lon": x7 + W / 4}, {"lat": y7 + W / 2, "lon": x7 + W / 2}]
    return {
        "osm_nodes": [point(n, *place) for n, place in enumerate(places, 1)],
        "osm_ways": [("town", "roads", FETCHED, 1, "way", 1, road, {"highway": "residential"}, 1, FETCHED)],
        "iris_tracts": tracts,
        "census_population": [(t[0], t[1], "H", "t", 100.0, *[None] * 5) for t in tracts if t[1] != "75103"]
        + [("920010101", "92001", "H", "t", 5.0, *[None] * 5)],
        # From the middle of zone 1's west tract to the middle of its east tract.
        "green_spaces": [(1, "park", "Square", "x", "75001", box(x1 + W / 4, y1, W / 2, W))],
        "terrace_permits": [],
        "school_rolls": [],
    }


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("town"))
    for name, rows in town_rows().items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def area_m2(spark, text):
    shape = polygon_from_geojson(F.lit(text))
    return spark.range(1).select(polygon_area(project_polygon(shape, LAMBERT93, WGS84))).first()[0]


def test_points_of_the_town(spark, town):
    # Inner borders are part of the town; only the point outside is left out.
    assert {r["osm_id"] for r in layers.restrict_to_area(spark, town).collect()} == {1, 2, 3, 4, 6, 7}


def test_codes_found_on_one_side_only(spark, town):
    found = {tuple(r) for r in layers.key_set_diff(spark, town).where("source in ('population', 'target')").collect()}
    no_bins = {("target", "absent", f"{z:02}") for z in range(1, 21) if z not in (1, 7)}
    assert found == no_bins | {("population", "absent", "03")}


def test_zone_set_violations(spark, town):
    tracts = zones.tract_layer(spark.read.parquet(f"{town}/iris_tracts.parquet"))
    assert zones.zone_violations(tracts).count() == 0
    odd = tracts.where("code_insee != '75105'").withColumns({
        "code_insee": F.when(F.col("code_insee") == "75106", "75199").otherwise(F.col("code_insee")),
        "nom_commune": F.when(F.col("code_iris") == "751080101", "other").otherwise(F.col("nom_commune")),
        "geometry": F.when(F.col("code_insee") != "75109", F.col("geometry")),
    })
    assert {tuple(r) for r in zones.zone_violations(odd).collect()} == {
        ("missing", "05"), ("missing", "06"), ("unexpected", "99"), ("repeated", "08"), ("empty_geometry", "09")}


def test_master_table_values(spark, town):
    rows = {r["arrondissement_code"]: r for r in master.build_master_table(spark, town).collect()}
    assert len(rows) == 20
    one, seven = rows["01"], rows["07"]
    assert (one["y_bin_count"], one["x1_population"], seven["y_bin_count"], seven["x2_commerce_restaurant_count"]) == (3, 200.0, 1, 1)
    x1, y1 = corner(1)
    assert one["x4_green_area_m2"] == pytest.approx(area_m2(spark, box(x1 + W / 4, y1, W / 2, W)), rel=1e-4)
    x7, y7 = corner(7)
    metres = spatial.projected_length(*[F.lit(v) for v in (x7 + W / 4, y7 + W / 2, x7 + W / 2, y7 + W / 2)])
    assert seven["x5_road_length_km"] == pytest.approx(spark.range(1).select(metres).first()[0] / 1000)
    assert rows["03"]["x1_population"] == 0.0
