"""The neural comparison job: a small network against the linear baseline on the master table.

Zones are split seeded and unstratified (exactly ceil(0.2 n) test rows); the network is fitted on
the training zones with a scaler fitted on them alone; out-of-fold predictions refit scaler and
network per fold (leave-one-out by default). Metrics go to one long table beside the linear
baseline refitted on all zones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.operators import linear, neural
from zonegap.plans.master import ZONE_KEY, build_master, read_master_csv, validate_features, write_master_csv
from zonegap.plans.ranking import RankingRun
from zonegap.session import data_output_root, small_table
from zonegap.sources.schemas import FEATURES, TARGET


@dataclass
class NeuralRun:
    """Neural fits and metrics for one master table; every table is built once, on first use."""

    spark: SparkSession
    master: DataFrame
    folds: int | None = None
    cfg: neural.MLPConfig | None = None

    @cached_property
    def data(self) -> DataFrame:
        return validate_features(self.master).persist()

    @cached_property
    def split(self) -> DataFrame:
        return neural.train_test_split(self.data).persist()

    @cached_property
    def model(self) -> neural.MLPModels:
        train = self.split.where(F.col("split") == "train")
        return neural.fit_mlp(train, FEATURES, TARGET, cfg=self.cfg)

    @cached_property
    def predictions(self) -> DataFrame:
        pred = self.model.predict(self.split, "y_predicted").withColumn(
            "y_observed", F.col(TARGET).cast("double")
        )
        return pred.withColumn("residual", F.col("y_observed") - F.col("y_predicted")).select(
            ZONE_KEY, "y_observed", "y_predicted", "residual", "split"
        )

    @cached_property
    def folded(self) -> tuple[DataFrame, int]:
        df, n = neural.assign_folds(self.data, folds=self.folds)
        return df.persist(), n

    @cached_property
    def out_of_fold(self) -> DataFrame:
        df, n_models = self.folded
        models = neural.fit_mlp(df, FEATURES, TARGET, fold="fold", n_models=n_models, cfg=self.cfg)
        base = df.withColumn("y_observed", F.col(TARGET).cast("double"))
        return neural.out_of_fold_predict(base, models, [ZONE_KEY, "fold", "y_observed"]).persist()

    @cached_property
    def baseline(self) -> RankingRun:
        """The linear model refitted on all zones of the same table."""
        return RankingRun(self.spark, None, given_master=self.master)

    def metrics(self) -> DataFrame:
        """Long (model, split, metric, value): mlp on train, test, loocv; linear on all zones."""
        per_split = linear.metric_values(self.predictions, "y_observed", "y_predicted", ["split"])
        loo = linear.metric_values(self.out_of_fold, "y_observed", "y_predicted").withColumn("split", F.lit("loocv"))
        mlp = per_split.unionByName(loo).withColumn("model", F.lit("mlp"))
        lin = self.baseline.predictions
        linm = linear.metric_values(lin, TARGET, "y_predicted").withColumn("split", F.lit("all")).withColumn(
            "model", F.lit("linear")
        )
        wide = mlp.unionByName(linm).select("model", "split", "r2", "rmse", "mae")
        return wide.unpivot(["model", "split"], ["r2", "rmse", "mae"], "metric", "value")


def _run(spark: SparkSession, data_dir: str) -> NeuralRun:
    return NeuralRun(spark, build_master(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).split.select(ZONE_KEY, "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return neural.split_summary(_run(spark, data_dir).split, TARGET)


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the network on the training zones, store it as a reusable model, return its parameters."""
    run = _run(spark, data_dir)
    model = run.model
    path = f"{data_output_root(spark, data_dir)}/mlp_model"
    small_table(spark, [(model.to_json(0),)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return small_table(spark, model.parameter_rows(0), "layer int, to_unit int, from_unit int, value double")


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).predictions


def cross_val_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).out_of_fold.select(ZONE_KEY, "fold", "y_observed", "y_predicted")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).metrics()


def run_neural_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the saved master table (delimited text) to predictions, metrics, split summary and comparison."""
    root = data_output_root(spark, data_dir)
    built = build_master(spark, data_dir)
    write_master_csv(built, f"{root}/neural/master_csv")
    master = read_master_csv(spark, f"{root}/neural/master_csv").persist()
    run = NeuralRun(spark, master)
    comparison = run.metrics().persist()
    outputs = {
        "neural/predictions": run.predictions,
        "neural/split_summary": neural.split_summary(run.split, TARGET),
        "neural/out_of_fold": run.out_of_fold,
        "neural/comparison": comparison,
        "neural/metrics": comparison.where("model = 'mlp'").select(F.concat_ws("_", "split", "metric").alias("metric"), "value"),
        "neural/baseline_metrics": run.baseline.metrics,
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").option("header", "true").csv(f"{root}/{name}")
    return comparison
