"""Accounts for every raw row: used in the master table, or left out and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonegap.operators import reasons, zones
from zonegap.plans import common


def reasons_by_source(spark: SparkSession, data_dir: str, prefix: str = zones.DEFAULT_PREFIX) -> dict[str, DataFrame]:
    """Each raw table, whole, with the first reason that keeps a row out of the master table, else 'used'."""
    raw = lambda name: common.raw(spark, data_dir, name)
    tracts = common.tracts(spark, data_dir)
    zones.validate_zones(tracts, prefix)
    layer = zones.zone_region_layer(tracts, prefix)
    codes = zones.zone_tracts(tracts, prefix).select(zones.ZONE_KEY).distinct()
    return {
        "osm_nodes": reasons.point_reasons(raw("osm_nodes"), layer),
        "osm_ways": reasons.road_reasons(raw("osm_ways"), layer),
        "iris_tracts": reasons.tract_reasons(raw("iris_tracts"), prefix),
        "green_spaces": reasons.green_reasons(raw("green_spaces"), layer),
        "census_population": reasons.census_reasons(raw("census_population"), codes, prefix),
        "terrace_permits": reasons.terrace_reasons(raw("terrace_permits"), codes),
        "school_rolls": reasons.school_reasons(raw("school_rolls"), codes, prefix),
    }


def reconcile_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw table and reason; the rows themselves are written to ``left_out/<table>`` with their reason.

    Used rows are written without their values, so one pass over a table both keeps what was left out and counts
    all of it, at the size of what was left out.
    """
    counts = []
    for source, rows in reasons_by_source(spark, data_dir).items():
        left_out = F.col("reason") != reasons.USED
        values = [F.when(left_out, F.col(c)).alias(c) for c in rows.columns if c != "reason"]
        written = common.write_table(rows.select("reason", *values), data_dir, f"left_out/{source}")
        counts.append(written.groupBy(F.lit(source).alias("source"), "reason").agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)
