"""Profiling jobs over the master table and the raw population table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonegap.operators import profile
from zonegap.plans import common
from zonegap.plans.master import build_master
from zonegap.sources.schemas import FEATURES, POPULATION_MEASURES, TARGET

NUMERIC = [TARGET] + FEATURES


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the target and each feature of the master table."""
    return profile.describe_columns(build_master(spark, data_dir), NUMERIC)


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every population measure, for tables too large for exact ranks."""
    return profile.approx_describe_columns(common.raw(spark, data_dir, "census_population"), POPULATION_MEASURES)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the population table, most missing first."""
    return profile.missing_profile(common.raw(spark, data_dir, "census_population"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(build_master(spark, data_dir), NUMERIC)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.target_correlations(build_master(spark, data_dir), TARGET, FEATURES)


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return profile.histogram(build_master(spark, data_dir), TARGET, bins)


def density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    return profile.density_curve(build_master(spark, data_dir), TARGET, points)
