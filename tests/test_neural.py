import numpy as np
from pyspark.sql import functions as F

from zonegap.operators import neural


def _data(spark, n=20, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 10.0, 100.0]
    y = x @ [1.0, 0.2, 0.01] + rng.normal(size=n)
    rows = [(f"{i:02d}", float(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "arrondissement_code string, y double, a double, b double, c double")


def test_split_is_exact_and_partition_free(spark):
    df = _data(spark, n=23)
    splits = []
    for parts in (1, 4):
        s = neural.train_test_split(df.repartition(parts))
        rows = {r["arrondissement_code"]: r["split"] for r in s.collect()}
        assert sum(v == "test" for v in rows.values()) == 5
        splits.append(rows)
    assert splits[0] == splits[1]


def test_sql_prediction_matches_numpy(spark):
    df = _data(spark)
    cfg = neural.MLPConfig(max_epochs=50)
    model = neural.fit_mlp(df, ["a", "b", "c"], "y", cfg=cfg)
    got = {r["arrondissement_code"]: r["p"] for r in model.predict(df, "p").collect()}
    pdf = df.toPandas()
    ref = model.predict_arrays(pdf[["a", "b", "c"]].to_numpy(), np.zeros(len(pdf), dtype=int))
    for k, v in zip(pdf["arrondissement_code"], ref):
        assert abs(got[k] - v) < 1e-9
    assert len(model.parameter_rows()) == 3 * 8 + 8 + 8 * 4 + 4 + 4 + 1


def test_training_reduces_loss_and_gradient_is_right():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(12, 3))
    y = x @ [2.0, -1.0, 0.5]
    cfg = neural.MLPConfig()
    params = [p[None] for p in neural.init_weights([3, 8, 4, 1], 42)]
    state = {"params": params, "m": [np.zeros_like(p) for p in params], "v": [np.zeros_like(p) for p in params],
             "t": np.zeros(1), "best": np.full(1, np.inf), "stall": np.zeros(1), "done": np.zeros(1, dtype=bool),
             "mu": np.zeros((1, 3)), "sd": np.ones((1, 3))}
    mask = np.ones((1, 12))

    def loss(ps):
        out = neural._forward(ps, x[None])[-1][:, :, 0]
        pen = sum((ps[2 * i] ** 2).sum() for i in range(3))
        return float(((out - y) ** 2).sum() / 24 + cfg.alpha * pen / 24)

    # One Adam step moves each weight against its gradient sign; compare with finite differences.
    after = neural.train_rounds(state, x, y, mask, cfg, 1)
    eps = 1e-6
    for li in range(len(params)):
        flat = params[li].reshape(-1)
        for j in range(min(flat.size, 5)):
            up = [p.copy() for p in params]
            up[li].reshape(-1)[j] += eps
            down = [p.copy() for p in params]
            down[li].reshape(-1)[j] -= eps
            g = (loss(up) - loss(down)) / (2 * eps)
            step = after["params"][li].reshape(-1)[j] - flat[j]
            if abs(g) > 1e-6:
                assert np.sign(step) == -np.sign(g)
    trained = neural.train_rounds(state, x, y, mask, cfg, 300)
    assert loss(trained["params"]) < loss(params)


def test_out_of_fold_models_never_see_their_fold(spark):
    df = _data(spark, n=10)
    folded, n = neural.assign_folds(df)
    assert n == 10
    assert sorted(r["fold"] for r in folded.collect()) == list(range(10))
    cfg = neural.MLPConfig(max_epochs=20)
    models = neural.fit_mlp(folded, ["a", "b", "c"], "y", fold="fold", n_models=n, cfg=cfg)
    pdf = folded.toPandas().sort_values("fold")
    x = pdf[["a", "b", "c"]].to_numpy()
    for m in range(n):
        keep = pdf["fold"].to_numpy() != m
        assert np.allclose(models.mu[m], x[keep].mean(axis=0))
    out = neural.out_of_fold_predict(folded, models, ["arrondissement_code", "fold"])
    assert out.count() == 10 and out.where(F.col("y_predicted").isNull()).count() == 0


def test_training_does_not_depend_on_the_partitioning(spark):
    df = _data(spark, n=60)
    pdf = df.toPandas()
    x = pdf[["a", "b", "c"]].to_numpy()

    def trained(parts, epochs, rows_per_task=1000):
        cfg = neural.MLPConfig(max_epochs=epochs, rows_per_task=rows_per_task)
        model = neural.fit_mlp(df.repartition(parts), ["a", "b", "c"], "y", cfg=cfg)
        return model.predict_arrays(x, np.zeros(len(x), dtype=int))

    one = trained(1, 300)
    for parts in (4, 8):
        assert np.allclose(one, trained(parts, 300), atol=1e-6)
    # Rows spread over several tasks take the same steps.
    assert np.allclose(trained(1, 5), trained(3, 5, rows_per_task=25), atol=1e-9)


def test_split_and_folds_are_exact_on_large_tables(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("arrondissement_code"), F.repeat(F.lit("x"), 50).alias("text")).persist()
    members = []
    for parts in (3, 6, 8):
        test = neural.train_test_split(df.repartition(parts)).where("split = 'test'")
        members.append({r[0] for r in test.select("arrondissement_code").collect()})
    assert len(members[0]) == 4000
    assert members[0] == members[1] == members[2]
    folded, n = neural.assign_folds(df)
    assert folded.select("fold").distinct().count() == n == 20_000


def test_models_trained_in_blocks_equal_those_of_one_task(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(90, 2))
    rows = [(i, float(a), float(b), float(3 * a - b)) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "fold int, a double, b double, y double").repartition(5)
    fit = lambda cells: neural.fit_mlp(df, ["a", "b"], "y", fold="fold", n_models=90, cfg=neural.MLPConfig(max_epochs=40, cells_per_task=cells))
    whole, blocks = fit(10**6), fit(90 * 8)
    for p, q in zip(whole.params, blocks.params, strict=True):
        assert p.shape == q.shape
        assert np.allclose(p, q, rtol=1e-9, atol=1e-12)
