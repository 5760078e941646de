"""The ranking job: clusters, least squares and the zones with fewer targets than predicted.

From the master table: k-means clusters on standardized features, dummies for all clusters but
the first, least squares of the target on the seven raw features and the dummies, in-sample
predictions, priority score = predicted - observed, and a rank by that score. Leave-one-out error
comes in closed form from the leverage of each zone, with no refits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.functions.geometry import polygon_to_geojson
from zonegap.operators import linear, zones
from zonegap.plans import common
from zonegap.plans.master import ZONE_KEY, ZONE_NAME, build_master, validate_features
from zonegap.session import data_output_root, small_table
from zonegap.sources.schemas import FEATURES, TARGET

K = 3


@dataclass
class RankingRun:
    """The ranking computed from one data folder; every table is built once, on first use."""

    spark: SparkSession
    data_dir: str | None
    k: int = K
    given_master: DataFrame | None = None

    @cached_property
    def master(self) -> DataFrame:
        if self.given_master is not None:
            return self.given_master
        return build_master(self.spark, self.data_dir).persist()

    @cached_property
    def features(self) -> DataFrame:
        return validate_features(self.master)

    @cached_property
    def clusters(self) -> DataFrame:
        return linear.kmeans_zones(self.features, FEATURES, k=self.k).persist()

    @cached_property
    def dummy_columns(self) -> list[str]:
        return [f"cl_{j}" for j in range(2, self.k + 1)]

    @cached_property
    def dummies(self) -> DataFrame:
        return linear.cluster_dummies(self.clusters, self.k).persist()

    @cached_property
    def design(self) -> DataFrame:
        return self.features.join(self.dummies, ZONE_KEY).persist()

    @cached_property
    def regressors(self) -> list[str]:
        return FEATURES + self.dummy_columns

    @cached_property
    def fit(self) -> linear.LinearFit:
        return linear.LinearFit(self.design, TARGET, self.regressors)

    @cached_property
    def predictions(self) -> DataFrame:
        pred = linear.priority_scores(linear.with_predictions(self.design, self.fit))
        return pred.select(ZONE_KEY, ZONE_NAME, TARGET, "y_predicted", "residual", "priority_score",
                           "cluster_label", *self.dummy_columns)

    @cached_property
    def ranking(self) -> DataFrame:
        ranked = linear.priority_rank(self.predictions)
        return ranked.select("priority_rank", ZONE_KEY, ZONE_NAME, TARGET, "y_predicted", "residual",
                             "priority_score", "cluster_label", *self.dummy_columns).persist()

    @cached_property
    def coefficients(self) -> DataFrame:
        return small_table(self.spark, self.fit.coefficient_rows(), "term_order int, term string, coefficient double")

    @cached_property
    def fit_metrics(self) -> DataFrame:
        return linear.regression_metrics(self.predictions, TARGET, "y_predicted", len(self.regressors))

    @cached_property
    def metrics(self) -> DataFrame:
        """Fit quality, and the pooled leave-one-out errors beside it."""
        rmse, mae = self.loo_metrics
        return self.fit_metrics.unionByName(small_table(self.spark, [("loocv_rmse", rmse), ("loocv_mae", mae)], "metric string, value double"))

    @cached_property
    def loo(self) -> DataFrame:
        return linear.loo_predictions(self.design, self.fit).select(ZONE_KEY, TARGET, "y_loo_predicted")

    @cached_property
    def loo_metrics(self) -> tuple[float | None, float | None]:
        m = linear.metric_values(self.loo, TARGET, "y_loo_predicted").first()
        return (m["rmse"], m["mae"]) if m else (None, None)

    @cached_property
    def profiles(self) -> DataFrame:
        return linear.cluster_profiles(self.master, self.clusters, FEATURES)

    def summary(self) -> DataFrame:
        rmse, mae = self.loo_metrics
        top = self.ranking.where(F.col("priority_rank") == 1).select(ZONE_KEY)
        counts = self.ranking.agg(F.count(F.lit(1)).alias("rows_total"))
        row = counts.first()
        top_row = top.first()
        return small_table(
            self.spark,
            [(row["rows_total"], self.k, top_row[0] if top_row else None, rmse, mae)],
            "rows_total bigint, cluster_count int, priority_top_arrondissement string, "
            "loocv_rmse double, loocv_mae double",
        )

    def scored_zone_features(self) -> DataFrame:
        """Scored master rows with outlines as GeoJSON feature text, one per line."""
        scored = self.master.join(self.ranking.drop(ZONE_NAME, TARGET), ZONE_KEY)
        props = [c for c in scored.columns if c != "geometry"]
        feature = F.struct(
            F.lit("Feature").alias("type"),
            F.struct(*props).alias("properties"),
            polygon_to_geojson(F.col("geometry")).alias("geometry"),
        )
        return scored.select(F.to_json(feature).alias("value"))

    def write_outputs(self) -> None:
        """Overwrite every output table of the run; a rerun replaces them completely."""
        root = data_output_root(self.spark, self.data_dir or "")
        tables = {
            "ranking/master": self.master.drop("geometry"),
            "ranking/features": self.features,
            "ranking/clusters": self.dummies,
            "ranking/cluster_profiles": self.profiles,
            "ranking/coefficients": self.coefficients,
            "ranking/metrics": self.metrics,
            "ranking/predictions": self.predictions,
            "ranking/ranking": self.ranking,
        }
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{root}/{name}")
        self.scored_zone_features().write.mode("overwrite").text(f"{root}/ranking/scored_zones_geojson")
        self.summary().coalesce(1).write.mode("overwrite").json(f"{root}/ranking/run_summary")


def run_priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sources to clusters, regression and the ranking of under-served zones; writes every output."""
    run = RankingRun(spark, data_dir)
    run.write_outputs()
    return run.ranking.orderBy("priority_rank")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RankingRun(spark, data_dir)
    return linear.standardize(run.features, FEATURES)


def kmeans_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return RankingRun(spark, data_dir).clusters.select(ZONE_KEY, "cluster_label")


def dense_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = RankingRun(spark, data_dir).clusters.select(ZONE_KEY, "cluster_label")
    return linear.dense_relabel(labels).select(ZONE_KEY, "cluster_label", "cluster_number")


def cluster_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RankingRun(spark, data_dir)
    return run.dummies.select(ZONE_KEY, "cluster_label", *run.dummy_columns)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return RankingRun(spark, data_dir).profiles


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return RankingRun(spark, data_dir).coefficients


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return RankingRun(spark, data_dir).fit_metrics


def ols_loocv(spark: SparkSession, data_dir: str) -> DataFrame:
    return RankingRun(spark, data_dir).loo


def priority_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return RankingRun(spark, data_dir).predictions.select(
        ZONE_KEY, TARGET, "y_predicted", "residual", "priority_score"
    )


def priority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return RankingRun(spark, data_dir).ranking.select("priority_rank", ZONE_KEY, "priority_score")


def top_priority_zones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most under-served zones, by rank."""
    ranked = RankingRun(spark, data_dir).ranking
    return ranked.where(F.col("priority_rank") <= k).select("priority_rank", ZONE_KEY, "priority_score").orderBy(
        "priority_rank"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary record of a ranking run, written as JSON."""
    run = RankingRun(spark, data_dir)
    summary = run.summary()
    summary.coalesce(1).write.mode("overwrite").json(f"{data_output_root(spark, data_dir)}/ranking/run_summary")
    return summary


def score_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = RankingRun(spark, data_dir).ranking
    return linear.score_scale(ranked).select(ZONE_KEY, "priority_score", "score_scaled")


class LayerSizeError(ValueError):
    """The joined map layer does not have one row per zone."""


def ranked_zone_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone outlines with rank, score, scaled score and centroid; written as GeoJSON features."""
    run = RankingRun(spark, data_dir)
    tract_layer = common.tracts(spark, data_dir)
    zs = zones.build_zones(tract_layer).withColumn(ZONE_KEY, F.lpad(ZONE_KEY, 2, "0"))
    rank = run.ranking.select(F.lpad(ZONE_KEY, 2, "0").alias(ZONE_KEY), "priority_rank", "priority_score")
    joined = zs.join(rank, ZONE_KEY, "left")
    layer = zones.zone_region_layer(tract_layer)
    cents = zones.centroids(layer.edges, with_total=False).select(
        F.col("k").alias(ZONE_KEY), F.col("cx").alias("centroid_lon"), F.col("cy").alias("centroid_lat")
    )
    joined = linear.score_scale(joined.join(cents, ZONE_KEY, "left")).persist()
    n_zones, n_rows = zs.count(), joined.count()
    if n_zones != n_rows:
        raise LayerSizeError(f"joined layer has {n_rows} rows for {n_zones} zones")
    cols = [ZONE_KEY, ZONE_NAME, "priority_rank", "priority_score", "score_scaled", "centroid_lon", "centroid_lat"]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*cols).alias("properties"),
        polygon_to_geojson(F.col("geometry")).alias("geometry"),
    )
    joined.select(F.to_json(feature).alias("value")).write.mode("overwrite").text(
        f"{data_output_root(spark, data_dir)}/ranked_zone_layer"
    )
    return joined.select(*cols).orderBy(ZONE_KEY)


def ranked_zone_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking as UTF-8 delimited text with a header and read it back unchanged."""
    ranked = RankingRun(spark, data_dir).ranking.select("priority_rank", ZONE_KEY, ZONE_NAME, "priority_score")
    path = f"{data_output_root(spark, data_dir)}/ranking_csv"
    ranked.write.mode("overwrite").options(**common.CSV_EXPORT).csv(path)
    back = spark.read.schema(
        "priority_rank bigint, arrondissement_code string, arrondissement_name string, priority_score double"
    ).options(**common.CSV_EXPORT).csv(path)
    return back.withColumn(ZONE_KEY, F.lpad(ZONE_KEY, 2, "0")).orderBy("priority_rank")
