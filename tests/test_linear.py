import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from zonegap.operators import linear

# Observed and predicted bins of 20 zones from a published ranking run, with p = 9 regressors.
PUBLISHED = [
    ("17", 323, 557.117), ("20", 172, 322.199), ("07", 179, 301.289), ("16", 161, 279.372), ("18", 158, 265.746),
    ("08", 177, 279.375), ("19", 390, 474.790), ("02", 75, 148.373), ("09", 108, 156.207), ("11", 123, 144.307),
    ("04", 161, 159.646), ("14", 437, 414.880), ("03", 114, 82.689), ("10", 384, 352.409), ("06", 154, 109.924),
    ("15", 526, 449.715), ("01", 333, 235.307), ("12", 367, 248.628), ("05", 318, 146.191), ("13", 955, 486.837),
]


def test_published_metrics_and_order(spark):
    df = spark.createDataFrame(PUBLISHED, "arrondissement_code string, y long, y_predicted double")
    m = {r["metric"]: r["value"] for r in linear.regression_metrics(df, "y", "y_predicted", 9).collect()}
    assert abs(m["r2"] - 0.462293) < 1e-3 and abs(m["adjusted_r2"] + 0.021643) < 1e-3
    assert abs(m["rmse"] - 145.989622) < 1e-3 and abs(m["mae"] - 106.277379) < 1e-3
    ranked = linear.priority_rank(linear.priority_scores(df, "y"), "arrondissement_code")
    order = [r[0] for r in ranked.orderBy("priority_rank").select("arrondissement_code").collect()]
    assert order == [z for z, _, _ in PUBLISHED]


def _design(spark, n=30, p=4, seed=3, extra=None):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p)) * np.array([1.0, 100.0, 1e4, 0.01])[:p]
    y = x @ rng.normal(size=p) + rng.normal(size=n)
    cols = [f"x{i}" for i in range(p)]
    rows = [(f"{i:03d}", float(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, y double, " + ", ".join(f"{c} double" for c in cols))
    return df, x, y, cols


def test_ols_matches_lstsq_and_loo_matches_refits(spark):
    df, x, y, cols = _design(spark)
    fit = linear.LinearFit(df, "y", cols)
    design = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose([fit.intercept, *fit.coefficients], beta, rtol=1e-7, atol=1e-9)
    loo = {r["k"]: r["y_loo_predicted"] for r in linear.loo_predictions(df, fit).collect()}
    for i in range(len(y)):
        keep = np.arange(len(y)) != i
        b = np.linalg.lstsq(design[keep], y[keep], rcond=None)[0]
        assert math.isclose(loo[f"{i:03d}"], float(design[i] @ b), rel_tol=1e-6, abs_tol=1e-6)


def test_rank_deficient_gives_minimum_norm(spark):
    df, x, y, cols = _design(spark, p=2)
    df = df.withColumn("dup", F.col("x0")).withColumn("zero", F.lit(0.0))
    fit = linear.LinearFit(df, "y", cols + ["dup", "zero"])
    xc = np.column_stack([x, x[:, 0], np.zeros(len(y))])
    xc = xc - xc.mean(axis=0)
    beta = np.linalg.pinv(xc) @ (y - y.mean())
    assert np.allclose(fit.coefficients, beta, rtol=1e-6, atol=1e-9)


def test_cluster_dummies_and_relabel(spark):
    labels = spark.createDataFrame([("a", 9), ("b", 4), ("c", 7)], "arrondissement_code string, cluster_label int")
    got = {r["arrondissement_code"]: (r["cl_2"], r["cl_3"]) for r in linear.cluster_dummies(labels, 3).collect()}
    assert got == {"a": (0, 1), "b": (0, 0), "c": (1, 0)}
    two = spark.createDataFrame([("a", 5), ("b", 8)], "arrondissement_code string, cluster_label int")
    assert all(r["cl_3"] == 0 for r in linear.cluster_dummies(two, 3).collect())
    nums = {r["arrondissement_code"]: r["cluster_number"] for r in linear.dense_relabel(labels).collect()}
    assert nums == {"a": 3, "b": 1, "c": 2}


def test_global_rank_is_total_and_partition_independent(spark):
    rows = [(f"k{i:04d}", float((i * 37) % 11)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, s double").repartition(7)
    for parts in (1, 3, 8):
        out = linear.global_rank(df, [F.col("s").desc(), F.col("k")], "r", parts).collect()
        order = sorted(rows, key=lambda t: (-t[1], t[0]))
        assert {r["k"]: r["r"] for r in out} == {k: i + 1 for i, (k, _) in enumerate(order)}


def test_score_scale(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None)], "k string, priority_score double")
    got = {r["k"]: r["score_scaled"] for r in linear.score_scale(df).collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": None}


def test_global_rank_numbers_a_large_cached_table_without_gaps(spark):
    df = spark.range(300_000).select("id", F.rand(3).alias("s"), F.repeat(F.lit("text"), 20).alias("text")).persist()
    ranked = linear.global_rank(df, [F.col("s").desc(), F.col("id")], "r").persist()
    assert ranked.agg(F.countDistinct("r"), F.min("r"), F.max("r"), F.count("*")).first()[:] == (300_000, 1, 300_000, 300_000)
    later = ranked.select((F.col("r") + 1).alias("r"), F.col("s").alias("before"))
    assert ranked.join(later, "r").where("s > before").count() == 0
    df.unpersist()


def test_rank_deficient_fit_is_the_shortest_solution_on_raw_scales(spark):
    rng = np.random.default_rng(4)
    big, dummy = rng.normal(size=40) * 1e6, rng.integers(0, 2, 40).astype(float)
    y = 2e-6 * big + 50 * dummy
    df = spark.createDataFrame([(*map(float, r),) for r in zip(y, big, big, dummy)], "y double, a double, b double, d double")
    fit = linear.LinearFit(df, "y", ["a", "b", "d"])
    centred = np.stack([big, big, dummy], axis=1)
    centred = centred - centred.mean(axis=0)
    scale = np.array([1e6, 1e6, 1.0])
    assert np.allclose(fit.coefficients * scale, [1.0, 1.0, 50.0], atol=1e-6)
    assert np.allclose(centred @ fit.coefficients, y - y.mean())


def test_kmeans_finds_the_lowest_cost(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(9, 2)) * [1.0, 50.0]
    df = spark.createDataFrame([(f"{i:02}", *map(float, r)) for i, r in enumerate(x)], "k string, a double, b double").repartition(4)
    labels = {r["k"]: r["cluster_label"] for r in linear.kmeans_zones(df, ["a", "b"], key="k").collect()}
    z = (x - x.mean(0)) / x.std(0)

    def cost(groups):
        return sum(((z[groups == g] - z[groups == g].mean(0)) ** 2).sum() for g in set(groups))

    found = np.array([labels[f"{i:02}"] for i in range(9)])
    assert labels["00"] == 1 and set(found) == {1, 2, 3}
    assert math.isclose(cost(found), min(cost(np.array(g)) for g in itertools.product(range(3), repeat=9)), rel_tol=1e-9)


def test_kmeans_of_copies_and_of_nothing(spark):
    rows = [(f"{i:02}", float(min(i // 8, 2))) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, a double")
    labels = {r["k"]: r["cluster_label"] for r in linear.kmeans_zones(df, ["a"], key="k").collect()}
    assert labels == {k: int(a) + 1 for k, a in rows}
    assert {r[1] for r in linear.kmeans_zones(df.where("a = 1"), ["a"], key="k").collect()} == {1}
    assert linear.kmeans_zones(df.where("a > 5"), ["a"], key="k").count() == 0
