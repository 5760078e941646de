"""Zone clustering, least squares, leave-one-out error and the priority ranking.

Only model-sized state reaches the driver: column means and deviations, the p x p Gram matrix,
cluster centres. Everything per row (predictions, leverage, residuals, ranks) is a column
expression evaluated by the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonegap.session import ensure_checkpoint_dir

ZONE_KEY = "arrondissement_code"


def column_stats(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, means, population standard deviations) of the columns, in one aggregate."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    means = np.array([row[f"m{i}"] or 0.0 for i in range(len(cols))], dtype=float)
    stds = np.array([row[f"s{i}"] or 0.0 for i in range(len(cols))], dtype=float)
    return int(row["n"]), means, stds


def zscore(c: str, mean: float, std: float) -> Column:
    """(x - mean) / std; a constant column gives 0."""
    if not std > 0:
        return F.lit(0.0)
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, cols: list[str], key: str = ZONE_KEY, suffix: str = "_z") -> DataFrame:
    """Each column minus its mean over all rows, divided by its population standard deviation."""
    _, means, stds = column_stats(df, cols)
    return df.select(key, *[zscore(c, m, s).alias(c + suffix) for c, m, s in zip(cols, means, stds)])


def number_by_smallest_key(df: DataFrame, label: str, key: str, out: str) -> DataFrame:
    """Renumber groups 1..K in the order of each group's smallest key."""
    firsts = df.groupBy(label).agg(F.min(key).alias("_first"))
    numbered = firsts.select(label, F.row_number().over(Window.orderBy("_first")).cast("int").alias(out))
    # One row per cluster: K rows at most.
    return df.join(F.broadcast(numbered), label).drop(label)


def _spread_centres(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k of the rows, each drawn with a chance that grows with its squared distance from those before it."""
    centres = rows[rng.integers(len(rows), size=1)]
    while len(centres) < k:
        away = ((rows[:, None] - centres) ** 2).sum(-1).min(1)
        chance = away / away.sum() if away.sum() > 0 else None
        centres = np.vstack([centres, rows[rng.choice(len(rows), p=chance)]])
    return centres


def _cluster_sums(rows: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass over the rows for all sets of centres.

    Returns, per set and centre, the sums of the columns and the number of the rows nearest to it, and per set the
    sum of squared distances. A task sends one row per number, whatever its rows.
    """
    shape = (*centres.shape[:2], centres.shape[2] + 1)

    def add_up(batches):
        sums, costs = np.zeros(shape), np.zeros(len(centres))
        for batch in batches:
            x = batch.to_numpy(dtype=float)
            counted = np.column_stack([x, np.ones(len(x))])
            for i, own in enumerate(centres):
                away = np.stack([((x - c) ** 2).sum(1) for c in own], 1)
                costs[i] += away.min(1).sum()
                sums[i] += (away.argmin(1) == np.arange(len(own))[:, None]).astype(float) @ counted
        values = np.concatenate([sums.ravel(), costs])
        yield pd.DataFrame({"at": np.arange(len(values)), "value": values})

    parts = rows.mapInPandas(add_up, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    values = np.zeros(int(np.prod(shape)) + len(centres))
    for r in parts.collect():
        values[r["at"]] = r["value"]
    return values[: -len(centres)].reshape(shape), values[-len(centres) :]


def kmeans_zones(df: DataFrame, cols: list[str], k: int = 3, starts: int = 20, seed: int = 42,
                 max_iter: int = 300, key: str = ZONE_KEY, seed_rows: int = 10_000) -> DataFrame:
    """Euclidean k-means on standardized columns, best (lowest cost) of ``starts`` seeded runs.

    Returns (key, cluster_label) with labels 1..K numbered by each cluster's smallest key. All runs advance
    together, with one pass over the rows per step. They start from up to ``seed_rows`` distinct rows, picked by
    hash; every step then counts all rows.
    """
    z = standardize(df, cols, key).persist()
    zcols = [c + "_z" for c in cols]
    rows = z.select(*zcols)
    picked = rows.distinct().orderBy(F.xxhash64(*zcols), *zcols).limit(seed_rows).collect()
    if not picked:
        return z.select(key, F.lit(None).cast("int").alias("cluster_label"))
    seeds = np.array(picked, dtype=float)
    centres = np.stack([_spread_centres(seeds, k, np.random.default_rng([seed, i])) for i in range(starts)])
    costs, moving = np.full(starts, np.inf), np.arange(starts)
    for _ in range(max_iter):
        sums, costs[moving] = _cluster_sums(rows, centres[moving])
        sizes = sums[:, :, -1:]
        moved = np.where(sizes > 0, sums[:, :, :-1] / np.maximum(sizes, 1), centres[moving])
        for i, j in zip(*np.nonzero(sizes[:, :, 0] == 0)):  # a centre without rows goes to the row farthest from all
            moved[i, j] = seeds[((seeds[:, None] - moved[i]) ** 2).sum(-1).min(1).argmax()]
        still = np.abs(moved - centres[moving]).max((1, 2)) <= 1e-9
        centres[moving] = moved
        moving = moving[~still]
        if not len(moving):
            break
    best = centres[int(np.argmin(np.round(costs, 9)))]
    away = [sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(zcols, centre)), F.lit(0.0)) for centre in best]
    nearest = F.array_min(F.array(*[F.struct(d.alias("away"), F.lit(j).alias("at")) for j, d in enumerate(away)]))
    return number_by_smallest_key(z.select(key, nearest["at"].alias("_raw")), "_raw", key, "cluster_label")


def dense_relabel(labels: DataFrame, label: str = "cluster_label", out: str = "cluster_number") -> DataFrame:
    """Rank of each label among the sorted distinct labels, 1 for the smallest, without gaps."""
    distinct = labels.select(label).distinct()
    ranks = distinct.select(label, F.dense_rank().over(Window.orderBy(label)).cast("int").alias(out))
    return labels.join(F.broadcast(ranks), label)


def cluster_dummies(labels: DataFrame, k: int = 3, label: str = "cluster_label") -> DataFrame:
    """cl_j = 1 when the zone's renumbered cluster is j, for j = 2..K; number 1 is the reference."""
    numbered = dense_relabel(labels, label, "_num")
    return numbered.select(
        *[c for c in labels.columns],
        *[(F.col("_num") == j).cast("int").alias(f"cl_{j}") for j in range(2, k + 1)],
    )


def cluster_profiles(master: DataFrame, labels: DataFrame, cols: list[str], key: str = ZONE_KEY) -> DataFrame:
    """Mean raw feature values and size of each cluster."""
    joined = master.join(labels.select(key, "cluster_label"), key)
    return joined.groupBy("cluster_label").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in cols], F.count(F.lit(1)).alias("cluster_size")
    )


class LinearFit:
    """Least squares with intercept, minimum-norm when the design is rank-deficient.

    The Gram matrix of standardized columns is aggregated by Spark in one pass; the p x p solve is
    done on the driver. Exposes coefficients, and prediction and leverage column expressions.
    """

    def __init__(self, df: DataFrame, target: str, features: list[str]):
        self.target, self.features = target, features
        p = len(features)
        n, means, stds = column_stats(df, features + [target])
        self.n, self.means, self.stds = n, means[:p], stds[:p]
        self.y_mean = means[p]
        active = [i for i in range(p) if stds[i] > 0]
        self.active = active
        z = [zscore(features[i], means[i], stds[i]) for i in active]
        yc = F.col(target).cast("double") - F.lit(self.y_mean)
        sums = [F.sum(z[a] * z[b]).alias(f"g{a}_{b}") for a in range(len(z)) for b in range(a, len(z))]
        sums += [F.sum(z[a] * yc).alias(f"r{a}") for a in range(len(z))]
        m = len(z)
        g = np.zeros((m, m))
        r = np.zeros(m)
        if m:
            row = df.agg(*sums).first()
            for a in range(m):
                r[a] = row[f"r{a}"]
                for b in range(a, m):
                    g[a, b] = g[b, a] = row[f"g{a}_{b}"]
        beta = np.zeros(p)
        if m:
            s = stds[active]
            eig = np.linalg.eigvalsh(g) if m else np.array([])
            full_rank = eig.min() > 1e-10 * max(eig.max(), 1e-300)
            if full_rank:
                gamma = np.linalg.solve(g, r)
                beta[active] = gamma / s
            else:
                # The rank shows on standardized columns; among all solutions the shortest in raw units is taken.
                values, vectors = np.linalg.eigh(g)
                free = vectors[:, values <= 1e-10 * values.max()]
                free = np.where(np.abs(free) < 1e-9, 0.0, free) / s[:, None]
                one = np.linalg.pinv(g, rcond=1e-10, hermitian=True) @ r / s
                free = np.linalg.qr(free)[0]
                beta[active] = one - free @ (free.T @ one)
        self.coefficients = beta
        self.intercept = float(self.y_mean - float(beta @ self.means))
        self._zpinv = np.linalg.pinv(g, rcond=1e-10, hermitian=True) if m else np.zeros((0, 0))

    def coefficient_rows(self) -> list[tuple[int, str, float]]:
        rows = [(0, "Intercept", self.intercept)]
        rows += [(i + 1, f, float(b)) for i, (f, b) in enumerate(zip(self.features, self.coefficients))]
        return rows

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            if b != 0:
                expr = expr + F.lit(float(b)) * F.col(f).cast("double")
        return expr

    def leverage(self) -> Column:
        """Diagonal of the hat matrix: 1/n + z' (Z'Z)^+ z over the non-constant columns."""
        z = [zscore(self.features[i], self.means[i], self.stds[i]) for i in self.active]
        expr = F.lit(1.0 / self.n) if self.n else F.lit(None).cast("double")
        for a in range(len(z)):
            for b in range(len(z)):
                v = float(self._zpinv[a, b])
                if v != 0:
                    expr = expr + F.lit(v) * z[a] * z[b]
        return expr


def with_predictions(df: DataFrame, fit: LinearFit, out: str = "y_predicted") -> DataFrame:
    return df.withColumn(out, fit.prediction())


def loo_predictions(df: DataFrame, fit: LinearFit, out: str = "y_loo_predicted", tol: float = 1e-9) -> DataFrame:
    """Held-out prediction of each row from the fit on all other rows: y - e / (1 - h).

    A row with leverage 1 (alone in a dummy column) has no held-out prediction: NULL.
    """
    y = F.col(fit.target).cast("double")
    e = y - fit.prediction()
    h = fit.leverage()
    return df.withColumn(out, F.when(F.lit(1.0) - h > tol, y - e / (F.lit(1.0) - h)))


def metric_values(df: DataFrame, y: str, yhat: str, group: list[str] | None = None) -> DataFrame:
    """r2 (own mean), rmse (divide by n), mae and n over rows where both are present, per group."""
    group = group or []
    both = df.where(F.col(y).isNotNull() & F.col(yhat).isNotNull())
    err = F.col(y).cast("double") - F.col(yhat).cast("double")
    agg = both.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.var_pop(F.col(y).cast("double")) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).otherwise(
        F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return agg.select(
        *group, r2.alias("r2"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "mae", "n"
    )


def regression_metrics(df: DataFrame, y: str, yhat: str, n_features: int) -> DataFrame:
    """Long (metric, value) table: r2, adjusted_r2, rmse, mae, n_rows, n_features."""
    m = metric_values(df, y, yhat)
    p = F.lit(float(n_features))
    n = F.col("n").cast("double")
    adj = F.when(n > p + 1, F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (n - 1) / (n - p - 1))
    wide = m.select(
        F.col("r2"), adj.alias("adjusted_r2"), F.col("rmse"), F.col("mae"), n.alias("n_rows"),
        p.alias("n_features"),
    )
    return wide.unpivot([], wide.columns, "metric", "value")


def priority_scores(pred: DataFrame, y: str = "y_bin_count", yhat: str = "y_predicted") -> DataFrame:
    """residual = y - prediction; priority_score = prediction - y (positive: fewer than predicted)."""
    return pred.withColumn("residual", F.col(y).cast("double") - F.col(yhat)).withColumn(
        "priority_score", F.col(yhat) - F.col(y).cast("double")
    )


def global_rank(df: DataFrame, order: list[Column], out: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total order without gathering them into one task.

    Rows are range-partitioned on the order, numbered inside each partition, and shifted by the
    row counts of the partitions before them (one small count per partition). The partitioned rows
    are checkpointed: the borders come from a sample, so both uses must read one and the same split.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off")
    )
    # One row per partition.
    ranked = local.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(out, (F.col("_local") + F.col("_off")).cast("long")).drop("_pid", "_local", "_off")


def priority_rank(scores: DataFrame, key: str = ZONE_KEY) -> DataFrame:
    """priority_rank 1..n by priority_score descending (NULL last, ties by key)."""
    order = [F.col("priority_score").desc_nulls_last(), F.col(key).asc()]
    return global_rank(scores, order, "priority_rank")


def score_scale(df: DataFrame, score: str = "priority_score", out: str = "score_scaled") -> DataFrame:
    """(score - min) / (max - min) over non-null scores; NULL for a NULL score or when max equals min."""
    lo, hi = df.agg(F.min(score), F.max(score)).first()
    if lo is None or not hi > lo:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, (F.col(score) - F.lit(lo)) / F.lit(hi - lo))


def ceil_fraction(n: int, f: float) -> int:
    return int(math.ceil(f * n - 1e-12))
