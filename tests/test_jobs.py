"""Laws of the end-to-end jobs on the smallest raw tables."""

import math

import numpy as np
from pyspark.sql import functions as F

from zonegap.plans import layers, master, profile, ranking
from zonegap.sources.schemas import FEATURES


def test_master_and_ranking_laws(spark, sf0001):
    run = ranking.RankingRun(spark, sf0001)
    m = run.master.collect()
    assert len(m) == 20 and len({r["arrondissement_code"] for r in m}) == 20
    ranked = run.ranking.collect()
    assert sorted(r["priority_rank"] for r in ranked) == list(range(1, 21))
    by_rank = sorted(ranked, key=lambda r: r["priority_rank"])
    scores = [r["priority_score"] for r in by_rank]
    assert all(a >= b for a, b in zip(scores, scores[1:]))
    assert abs(sum(scores)) < 1e-6 * max(1.0, max(abs(s) for s in scores))
    assert all(math.isclose(r["residual"], -r["priority_score"]) for r in ranked)
    sizes = run.profiles.agg(F.sum("cluster_size")).first()[0]
    assert sizes == 20
    scaled = {r["arrondissement_code"]: r["score_scaled"] for r in linear_scale(run)}
    assert scaled[by_rank[0]["arrondissement_code"]] == 1.0 and scaled[by_rank[-1]["arrondissement_code"]] == 0.0


def linear_scale(run):
    from zonegap.operators import linear

    return linear.score_scale(run.ranking).collect()


def test_kmeans_assignment_is_to_nearest_mean(spark, sf0001):
    run = ranking.RankingRun(spark, sf0001)
    z = ranking.standardize(spark, sf0001).toPandas().set_index("arrondissement_code")
    labels = run.clusters.toPandas().set_index("arrondissement_code")["cluster_label"]
    z = z.loc[labels.index]
    means = z.groupby(labels).mean()
    for code, row in z.iterrows():
        d = ((means - row) ** 2).sum(axis=1)
        assert d.loc[labels[code]] <= d.min() + 1e-9
    assert set(labels) == set(range(1, len(means) + 1))


def test_standardize_law(spark, sf0001):
    z = ranking.standardize(spark, sf0001).toPandas()
    for c in [f + "_z" for f in FEATURES]:
        assert abs(z[c].mean()) < 1e-9
        var = (z[c] ** 2).mean()
        assert abs(var - 1) < 1e-9 or abs(var) < 1e-12


def test_clipped_shares_add_up(spark, sf0001):
    shares = layers.clip_polygons(spark, sf0001).groupBy("green_id").agg(F.sum("area_m2").alias("s"))
    areas = layers.green_space_layer(spark, sf0001).select("green_id", "area_m2", "repaired")
    joined = shares.join(areas, "green_id").where(~F.col("repaired")).collect()
    assert joined
    for r in joined:
        assert r["s"] <= r["area_m2"] * (1 + 1e-9)
    total = layers.zone_line_length(spark, sf0001).agg(F.sum("x5_road_length_km")).first()[0]
    pieces = layers.clip_lines(spark, sf0001).agg(F.sum("length_km")).first()[0]
    assert math.isclose(total, pieces, rel_tol=1e-12)


def test_profiles_against_numpy(spark, sf0001):
    m = master.build_master_table(spark, sf0001).toPandas()
    desc = {r["column_name"]: r for r in profile.describe_columns(spark, sf0001).collect()}
    for c in ["y_bin_count"] + FEATURES:
        v = m[c].astype(float).to_numpy()
        assert math.isclose(desc[c]["mean"], v.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(desc[c]["q25"], float(np.quantile(v, 0.25)), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(desc[c]["std"], float(np.std(v, ddof=1)), rel_tol=1e-9, abs_tol=1e-9)
    hist = profile.histogram(spark, sf0001).collect()
    assert len(hist) == 30 and sum(r["count"] for r in hist) == 20
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(spark, sf0001).collect()}
    assert len(corr) == 64
    a, b = m["y_bin_count"].astype(float), m["x1_population"].astype(float)
    if a.std() > 0 and b.std() > 0:
        assert math.isclose(corr[("y_bin_count", "x1_population")], float(np.corrcoef(a, b)[0, 1]), rel_tol=1e-9)


def test_exported_master_keeps_line_breaks_quotes_and_outer_spaces(spark, tmp_path):
    names = [' Élysée\n"nord"; 1er ', "plain", " a\r\nb"]
    rows = [(f"{i:02d}", name, i, 1.5, 2, 3, 0.25, 0.5, 0.0, 7) for i, name in enumerate(names)]
    made = spark.createDataFrame(rows, master.MASTER_SCHEMA)
    master.write_master_csv(made, str(tmp_path / "csv"))
    back = master.read_master_csv(spark, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, made.collect()))


def test_fit_metrics_have_six_rows(spark, sf0001):
    names = [r["metric"] for r in ranking.regression_metrics(spark, sf0001).collect()]
    assert sorted(names) == ["adjusted_r2", "mae", "n_features", "n_rows", "r2", "rmse"]
