import math

from pyspark.sql import functions as F

from zonegap.functions.geometry import (
    LAMBERT93,
    WGS84,
    lambert93_inverse_xy,
    lambert93_xy,
    polygon_area,
    polygon_from_geojson,
    project_polygon,
    reproject_layer,
    with_srid,
)


def test_lambert93_known_points(spark):
    df = spark.createDataFrame([(3.0, 46.5), (2.3522, 48.8566)], "lon double, lat double")
    x, y = lambert93_xy(F.col("lon"), F.col("lat"))
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    assert abs(rows[0]["x"] - 700000) < 1e-6 and abs(rows[0]["y"] - 6600000) < 1e-6
    assert abs(rows[1]["x"] - 652469.023) < 1e-2 and abs(rows[1]["y"] - 6862035.259) < 1e-2


def test_lambert93_round_trip(spark):
    df = spark.createDataFrame([(2.25, 48.8), (5.1, 43.2), (-1.5, 47.0)], "lon double, lat double")
    x, y = lambert93_xy(F.col("lon"), F.col("lat"))
    proj = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon, lat = lambert93_inverse_xy(F.col("x"), F.col("y"))
    for r in proj.select("lon", "lat", lon.alias("lon2"), lat.alias("lat2")).collect():
        assert abs(r["lon"] - r["lon2"]) < 1e-9 and abs(r["lat"] - r["lat2"]) < 1e-9


def test_geojson_and_area(spark):
    square_with_hole = (
        '{"type":"Polygon","coordinates":[[[0,0],[0,2],[2,2],[2,0],[0,0]],'
        '[[0.5,0.5],[1.5,0.5],[1.5,1.5],[0.5,1.5],[0.5,0.5]]]}'
    )
    multi = '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,1],[0,0]]],[[[2,2],[3,2],[3,3],[2,3],[2,2]]]]}'
    bad = '{"type":"Point","coordinates":[1,2]}'
    df = spark.createDataFrame([(square_with_hole,), (multi,), (bad,), (None,)], "g string")
    rows = df.select(polygon_area(polygon_from_geojson(F.col("g"))).alias("a")).collect()
    assert rows[0]["a"] == 3.0 and rows[1]["a"] == 2.0
    assert rows[2]["a"] is None and rows[3]["a"] is None


def test_reproject_requires_srid(spark):
    import pytest

    df = spark.createDataFrame([('{"type":"Polygon","coordinates":[[[2.3,48.8],[2.31,48.8],[2.31,48.81],[2.3,48.8]]]}',)], "g string")
    layer = df.select(polygon_from_geojson(F.col("g")).alias("geometry"))
    with pytest.raises(ValueError):
        reproject_layer(layer, "geometry", LAMBERT93)
    tagged = with_srid(layer, "geometry", WGS84)
    assert reproject_layer(tagged, "geometry", WGS84) is tagged
    out = reproject_layer(tagged, "geometry", LAMBERT93)
    assert out.schema["geometry"].metadata["srid"] == LAMBERT93
    area = out.select(polygon_area(F.col("geometry"))).first()[0]
    direct = tagged.select(polygon_area(project_polygon(F.col("geometry"), LAMBERT93, WGS84))).first()[0]
    assert math.isclose(area, direct)
