"""A small feed-forward regressor (7 -> 8 -> 4 -> 1, ReLU) trained with full-batch Adam on Spark.

Training rows are laid out by their own values, so the result doesn't depend on how the table was
partitioned. Up to ``rows_per_task`` rows train in one task. More are spread over a barrier stage whose
tasks add up their gradients in every epoch (about a second each), so that each step still follows all rows. Several models
(one per cross-validation fold) train in the same pass: a row trains every model except its own fold's.
Leave-one-out over many rows deals its models out in blocks, each trained by a task of its own, so that no
task holds them all; the rows are copied once per block, not per model.

Scalers are fitted per model on its training rows from per-fold sums aggregated by Spark.
Prediction is a plain column expression (``greatest(0, sum w x + b)`` per unit).
"""

from __future__ import annotations

import base64
import json
import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonegap.operators.linear import ceil_fraction, global_rank

ZONE_KEY = "arrondissement_code"


@dataclass
class MLPConfig:
    hidden: tuple[int, ...] = (8, 4)
    alpha: float = 1e-3
    learning_rate: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    max_epochs: int = 5000
    rows_per_task: int = 1_000_000
    #: Models times rows that one task trains together; this bounds its memory.
    cells_per_task: int = 250_000
    tol: float = 1e-4
    n_iter_no_change: int = 10
    seed: int = 42


def init_weights(sizes: list[int], seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and biases, drawn layer by layer from one seeded stream."""
    rng = np.random.RandomState(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = math.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-bound, bound, (fan_out, fan_in)))
        params.append(rng.uniform(-bound, bound, fan_out))
    return params


def _forward(params, xs):
    acts = [xs]
    n_layers = len(params) // 2
    for li in range(n_layers):
        w, b = params[2 * li], params[2 * li + 1]
        z = np.einsum("mni,mhi->mnh", acts[-1], w) + b[:, None, :]
        acts.append(np.maximum(z, 0.0) if li < n_layers - 1 else z)
    return acts


def train_rounds(state: dict, x: np.ndarray, y: np.ndarray, mask: np.ndarray, cfg: MLPConfig, epochs: int,
                 total: Callable[[list[np.ndarray]], list[np.ndarray]] = lambda own: own) -> dict:
    """Run ``epochs`` full-batch Adam steps for every model on these rows (mask: model x row).

    ``total`` adds up arrays over all tasks that hold rows; every task then takes the same step.
    """
    params = [p.copy() for p in state["params"]]
    m1 = [p.copy() for p in state["m"]]
    m2 = [p.copy() for p in state["v"]]
    t = state["t"].copy()
    best, stall, done = state["best"].copy(), state["stall"].copy(), state["done"].copy()
    nm = total([mask.sum(axis=1)])[0]
    active_rows = nm > 0
    xs = (x[None, :, :] - state["mu"][:, None, :]) / state["sd"][:, None, :]
    n_layers = len(params) // 2
    for _ in range(epochs):
        live = (~done) & active_rows
        if not live.any():
            break
        acts = _forward(params, xs)
        out = acts[-1][:, :, 0]
        err = (out - y[None, :]) * mask
        denom = np.where(nm > 0, nm, 1.0)
        penalty = sum((params[2 * li] ** 2).sum(axis=(1, 2)) for li in range(n_layers))
        delta = (err / denom[:, None])[:, :, None]
        grads = [None] * len(params)
        for li in reversed(range(n_layers)):
            w = params[2 * li]
            grads[2 * li] = np.einsum("mnh,mni->mhi", delta, acts[li])
            grads[2 * li + 1] = delta.sum(axis=1)
            if li > 0:
                delta = np.einsum("mnh,mhi->mni", delta, w) * (acts[li] > 0)
        squares, *grads = total([(err ** 2).sum(axis=1), *grads])
        loss = squares / (2 * denom) + cfg.alpha * penalty / (2 * denom)
        for li in range(n_layers):
            grads[2 * li] = grads[2 * li] + cfg.alpha * params[2 * li] / denom[:, None, None]
        t = t + live
        lr = cfg.learning_rate * np.sqrt(1 - cfg.beta2 ** np.maximum(t, 1)) / (1 - cfg.beta1 ** np.maximum(t, 1))
        for i, g in enumerate(grads):
            shape = (-1,) + (1,) * (g.ndim - 1)
            lv = live.reshape(shape)
            m1[i] = np.where(lv, cfg.beta1 * m1[i] + (1 - cfg.beta1) * g, m1[i])
            m2[i] = np.where(lv, cfg.beta2 * m2[i] + (1 - cfg.beta2) * g * g, m2[i])
            step = lr.reshape(shape) * m1[i] / (np.sqrt(m2[i]) + cfg.epsilon)
            params[i] = np.where(lv, params[i] - step, params[i])
        worse = loss > best - cfg.tol
        stall = np.where(live, np.where(worse, stall + 1, 0), stall)
        best = np.where(live, np.minimum(best, loss), best)
        done = done | (live & (stall > cfg.n_iter_no_change))
    return {"params": params, "m": m1, "v": m2, "t": t, "best": best, "stall": stall, "done": done,
            "mu": state["mu"], "sd": state["sd"], "rows": nm}


@dataclass
class MLPModels:
    """Fitted scalers and networks, one per model (fold)."""

    features: list[str]
    mu: np.ndarray
    sd: np.ndarray
    params: list[np.ndarray]

    def predict(self, df: DataFrame, out: str, m: int = 0) -> DataFrame:
        """Add the forward pass of model m as column ``out``, one projection per layer.

        Each hidden layer is materialized as columns before the next one reads it, so the plan
        stays linear in the network size.
        """
        prev = [(F.col(f).cast("double") - F.lit(float(self.mu[m, i]))) / F.lit(float(self.sd[m, i]))
                for i, f in enumerate(self.features)]
        n_layers = len(self.params) // 2
        cur = df
        for li in range(n_layers):
            w, b = self.params[2 * li][m], self.params[2 * li + 1][m]
            names = [f"_l{li}_{h}" for h in range(w.shape[0])]
            units = []
            for h in range(w.shape[0]):
                z = F.lit(float(b[h]))
                for i, a in enumerate(prev):
                    z = z + F.lit(float(w[h, i])) * a
                units.append((F.greatest(z, F.lit(0.0)) if li < n_layers - 1 else z).alias(names[h]))
            cur = cur.select("*", *units)
            prev = [F.col(n) for n in names]
        temp = [f"_l{li}_{h}" for li in range(n_layers) for h in range(self.params[2 * li][m].shape[0])]
        return cur.withColumn(out, prev[0]).drop(*temp)

    def predict_arrays(self, x: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Forward pass in numpy: row r uses model m[r]."""
        xs = (x - self.mu[m]) / self.sd[m]
        a = xs
        n_layers = len(self.params) // 2
        for li in range(n_layers):
            w, b = self.params[2 * li][m], self.params[2 * li + 1][m]
            z = np.einsum("ni,nhi->nh", a, w) + b
            a = np.maximum(z, 0.0) if li < n_layers - 1 else z
        return a[:, 0]

    def parameter_rows(self, m: int = 0) -> list[tuple[int, int, int | None, float]]:
        rows = []
        for li in range(len(self.params) // 2):
            w, b = self.params[2 * li][m], self.params[2 * li + 1][m]
            for h in range(w.shape[0]):
                for i in range(w.shape[1]):
                    rows.append((li + 1, h, i, float(w[h, i])))
                rows.append((li + 1, h, None, float(b[h])))
        return rows

    def to_json(self, m: int = 0) -> str:
        return json.dumps({
            "features": self.features,
            "mean": self.mu[m].tolist(),
            "scale": self.sd[m].tolist(),
            "params": [p[m].tolist() for p in self.params],
        })

    @classmethod
    def from_json(cls, text: str) -> "MLPModels":
        d = json.loads(text)
        return cls(d["features"], np.array([d["mean"]]), np.array([d["scale"]]),
                   [np.array([p]) for p in d["params"]])


def fold_scalers(df: DataFrame, features: list[str], fold: str | None, n_models: int):
    """Mean and standard deviation of each feature over each model's training rows.

    A model trains on every row outside its fold, so its sums are the totals minus its fold's.
    A constant feature gets scale 1.
    """
    group = [F.col(fold)] if fold else [F.lit(0).alias("_f")]
    sums = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)],
        *[F.sum(F.col(c).cast("double") ** 2).alias(f"q{i}") for i, c in enumerate(features)],
    ).collect()
    p = len(features)
    per = {}
    for r in sums:
        per[r[0]] = (r["n"], np.array([r[f"s{i}"] for i in range(p)]), np.array([r[f"q{i}"] for i in range(p)]))
    tot_n = sum(v[0] for v in per.values())
    tot_s = sum((v[1] for v in per.values()), np.zeros(p))
    tot_q = sum((v[2] for v in per.values()), np.zeros(p))
    mu, sd = np.zeros((n_models, p)), np.ones((n_models, p))
    for m in range(n_models):
        n, s, q = tot_n, tot_s.copy(), tot_q.copy()
        if fold and m in per:
            n, s, q = n - per[m][0], s - per[m][1], q - per[m][2]
        if n > 0:
            mean = s / n
            var = np.maximum(q / n - mean ** 2, 0.0)
            std = np.sqrt(var)
            mu[m] = mean
            sd[m] = np.where(std > 1e-12 * np.maximum(np.abs(mean), 1.0), std, 1.0)
    return mu, sd


def fit_mlp(df: DataFrame, features: list[str], target: str, fold: str | None = None, n_models: int = 1,
            cfg: MLPConfig | None = None) -> MLPModels:
    """Fit one network per model; with ``fold``, model m trains on the rows whose fold differs from m."""
    cfg = cfg or MLPConfig()
    mu, sd = fold_scalers(df, features, fold, n_models)
    sizes = [len(features), *cfg.hidden, 1]
    init = init_weights(sizes, cfg.seed)
    params = [np.repeat(p[None], n_models, axis=0) for p in init]
    state = {
        "params": params, "m": [np.zeros_like(p) for p in params], "v": [np.zeros_like(p) for p in params],
        "t": np.zeros(n_models), "best": np.full(n_models, np.inf), "stall": np.zeros(n_models),
        "done": np.zeros(n_models, dtype=bool), "mu": mu, "sd": sd,
    }
    cols = [F.col(c).cast("double").alias(c) for c in features] + [F.col(target).cast("double").alias("_y")]
    cols.append((F.col(fold) if fold else F.lit(-1)).cast("int").alias("_fold"))
    data = df.select(*cols)
    rows = data.count()
    tasks = max(1, -(-rows // cfg.rows_per_task))
    block = max(1, cfg.cells_per_task // max(1, rows))
    if tasks == 1 and block < n_models:
        params = _fit_blocks(data, state, features, n_models, block, cfg)
        return MLPModels(list(features), mu, sd, params)
    # Equal values go to the same task in the same order, however the table was partitioned.
    laid_out = data.repartition(tasks, *data.columns).sortWithinPartitions(*data.columns)

    def run(batches):
        # Every task of a barrier stage takes part in every sum, also one without rows.
        pdf = pd.concat([pd.DataFrame(columns=[*features, "_y", "_fold"], dtype=float), *batches])
        x, y = pdf[features].to_numpy(dtype=float), pdf["_y"].to_numpy(dtype=float)
        mask = (pdf["_fold"].to_numpy()[None, :] != np.arange(n_models)[:, None]).astype(float)
        context = BarrierTaskContext.get() if tasks > 1 else None

        def total(own: list[np.ndarray]) -> list[np.ndarray]:
            if context is None:
                return own
            parts = context.allGather(base64.b64encode(pickle.dumps(own)).decode())
            return [sum(arrays) for arrays in zip(*(pickle.loads(base64.b64decode(p)) for p in parts))]

        out = train_rounds(state, x, y, mask, cfg, cfg.max_epochs, total)
        if context is None or context.partitionId() == 0:
            yield pd.DataFrame({"blob": [pickle.dumps(out["params"])]})

    trained = laid_out.mapInPandas(run, "blob binary", barrier=tasks > 1).collect()  # one row
    return MLPModels(list(features), mu, sd, pickle.loads(trained[0]["blob"]) if trained else params)


def _fit_blocks(data: DataFrame, state: dict, features: list[str], n_models: int, block: int, cfg: MLPConfig) -> list[np.ndarray]:
    """Parameters of all models, trained ``block`` models to a task."""
    blocks = -(-n_models // block)
    copies = data.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(blocks, "_block")

    def train(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        models = np.arange(key[0] * block, min(n_models, (key[0] + 1) * block))
        own = {k: [p[models] for p in v] if isinstance(v, list) else v[models] for k, v in state.items()}
        pdf = pdf.sort_values([*features, "_y", "_fold"])
        mask = (pdf["_fold"].to_numpy()[None, :] != models[:, None]).astype(float)
        out = train_rounds(own, pdf[features].to_numpy(float), pdf["_y"].to_numpy(float), mask, cfg, cfg.max_epochs)
        return pd.DataFrame({"block": [key[0]], "blob": [pickle.dumps(out["params"])]})

    trained = copies.groupBy("_block").applyInPandas(train, "block int, blob binary").collect()  # about 1 KB per model
    parts = [pickle.loads(r["blob"]) for r in sorted(trained, key=lambda r: r["block"])]
    return [np.concatenate(p) for p in zip(*parts, strict=True)]


def train_test_split(df: DataFrame, key: str = ZONE_KEY, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, unstratified split: exactly ceil(f n) rows are 'test'.

    Membership depends only on the seed and the key: rows are ordered by a seeded hash of the key.
    """
    n = df.count()
    n_test = ceil_fraction(n, test_fraction)
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = global_rank(keyed, [F.col("_h").asc(), F.col(key).asc()], "_r")
    return ranked.withColumn("split", F.when(F.col("_r") <= n_test, "test").otherwise("train")).drop("_h", "_r")


def assign_folds(df: DataFrame, key: str = ZONE_KEY, folds: int | None = None, seed: int = 42) -> tuple[DataFrame, int]:
    """Fold id per row: one fold per row (leave-one-out) by default, else ``folds`` folds by a seeded hash."""
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = global_rank(keyed, [F.col("_h").asc(), F.col(key).asc()], "_r")
    if folds is None:
        n = df.count()
        return ranked.withColumn("fold", (F.col("_r") - 1).cast("int")).drop("_h", "_r"), n
    return ranked.withColumn("fold", ((F.col("_r") - 1) % folds).cast("int")).drop("_h", "_r"), folds


def out_of_fold_predict(df: DataFrame, models: MLPModels, keep: list[str], out: str = "y_predicted",
                        fold: str = "fold") -> DataFrame:
    """Predict every row with the model of its own fold, in Arrow batches."""
    feats = list(models.features)
    cols = keep + [c for c in feats if c not in keep] + ([fold] if fold not in keep else [])
    schema = df.select(*keep).schema.add(out, "double")

    def run(batches):
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            m = pdf[fold].to_numpy().astype(int)
            res = pdf[keep].copy()
            res[out] = models.predict_arrays(x, m) if len(pdf) else np.zeros(0)
            yield res

    return df.select(*cols).mapInPandas(run, schema)


def split_summary(df: DataFrame, y: str, split: str = "split") -> DataFrame:
    """Row count and target range of each split."""
    return df.groupBy(split).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.col(y).cast("double")).alias("y_min"),
        F.max(F.col(y).cast("double")).alias("y_max"),
        F.avg(F.col(y).cast("double")).alias("y_mean"),
    )

