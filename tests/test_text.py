from pyspark.sql import functions as F

from zonegap.functions.text import (
    fold_text,
    pad_code,
    parse_plain_decimal_or_zero,
    tags_json,
    zone_from_commune,
    zone_from_number,
)


def test_fold_text(spark):
    df = spark.createDataFrame([("Jardinière",), ("JARDINIERE",), ("Jardinière ",), (None,), ("Cœur",), ("m²",)], "s string")
    got = [r[0] for r in df.select(fold_text(F.col("s"))).collect()]
    assert got == ["jardiniere", "jardiniere", "jardiniere ", "", "cur", "m2"]


def test_codes(spark):
    df = spark.createDataFrame([("75311",), ("75311.0",), ("11",), ("1",), ("x",), (None,), ("",), ("92012",)], "c string")
    rows = df.select(
        zone_from_number(F.col("c")).alias("num"), pad_code(F.col("c"), 5).alias("pad"),
        zone_from_commune(F.col("c")).alias("com"),
    ).collect()
    assert [r["num"] for r in rows] == ["11", "11", "11", "01", None, None, None, "12"]
    assert rows[0]["pad"] == "75311" and rows[3]["pad"] == "00001"
    long = spark.createDataFrame([("1234567",)], "c string").select(pad_code(F.col("c"), 5)).first()[0]
    assert long == "1234567"


def test_plain_decimal(spark):
    vals = ["2", " 2.5 ", "1,5", "", None, "NaN", "abc", "-3", "1e3", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_plain_decimal_or_zero(F.col("v"))).collect()]
    assert got == [2.0, 2.5, 0.0, 0.0, 0.0, 0.0, 0.0, -3.0, 0.0, 0.5]


def test_tags_json(spark):
    import json

    df = spark.createDataFrame([({"b": "2", "a": 'x"y'},), (None,), ({},)], "t map<string,string>")
    got = [r[0] for r in df.select(tags_json(F.col("t"))).collect()]
    assert json.loads(got[0]) == {"a": 'x"y', "b": "2"}
    assert list(json.loads(got[0])) == ["a", "b"]
    assert got[1] == "{}" and got[2] == "{}"
