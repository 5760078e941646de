"""Column profiles: summary statistics, missing values, correlations, histograms, density curves.

Each profile is one aggregate pass (partial aggregation per task), reshaped into long rows by an
``explode`` over the aggregated row; nothing per row reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonegap.operators.ranks import quantiles
from zonegap.session import small_table

#: Cells of summed values per bandwidth of the density curve, and terms of the kernel's series kept for each.
CELLS_PER_BANDWIDTH, KERNEL_TERMS = 8, 9


def _long(row: DataFrame, entries: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std (NULL below 2 values), min, exact interpolated quartiles, max per column.

    The quartiles are searched for in a few more passes, so that no task holds a column's values.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)]
    row = df.agg(*[a.alias(f"a{i}") for i, a in enumerate(aggs)]).first()
    stats = {c: row[5 * i : 5 * i + 5] for i, c in enumerate(cols)}
    quartiles = quantiles(df, {c: s[0] for c, s in stats.items()}, [0.25, 0.5, 0.75])
    rows = [(c, n, mean, std if n >= 2 else None, low, *quartiles[c], high) for c, (n, mean, std, low, high) in stats.items()]
    numbers = ("mean", "std", "min", "q25", "q50", "q75", "max")
    return small_table(df.sparkSession, rows, "column_name string, count long, " + ", ".join(f"{c} double" for c in numbers))


def approx_describe_columns(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, min, max and approximate quartiles (rank error about n / accuracy) per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs += [
            F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"),
            F.col(f"q{i}")[1].alias("q50"),
            F.col(f"q{i}")[2].alias("q75"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _long(row, entries)


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, rows that are NULL or NaN, and their percentage; most missing first."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        bad = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            bad = bad | F.isnan(c)
        aggs.append(F.count_if(bad).alias(f"x{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"x{i}").alias("missing_count"),
            F.try_divide(F.col(f"x{i}") * 100.0, F.col("_rows")).alias("missing_pct"),
        )
        for i, f in enumerate(fields)
    ]
    return _long(row, entries).orderBy(F.col("missing_count").desc(), F.col("column_name"))


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL for a constant column or < 2 rows."""
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(b, a) >= 2) & (sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, diagonal included; r(a, b) = r(b, a)."""
    x = [F.col(c).cast("double") for c in cols]
    aggs = [pearson(x[i], x[j]).alias(f"r{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r{lo}_{hi}").alias("r")))
    return _long(row, entries)


def target_correlations(df: DataFrame, target: str, features: list[str], digits: int = 3) -> DataFrame:
    """Each feature's correlation with the target, rounded half-even, strongest positive first."""
    y = F.col(target).cast("double")
    row = df.agg(*[pearson(F.col(f).cast("double"), y).alias(f"r{i}") for i, f in enumerate(features)])
    entries = [F.struct(F.lit(f).alias("feature"), F.bround(F.col(f"r{i}"), digits).alias("r"))
               for i, f in enumerate(features)]
    return _long(row, entries).orderBy(F.col("r").desc_nulls_last(), F.col("feature"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] of the non-null values; the maximum falls in the last bin.

    Every bin 1..bins is listed, empty ones with count 0. When max equals min, the range is half a unit
    wider on both sides, and the middle bin holds all.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(0).cast("long").alias("count"))
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    # Multiplied before it is divided, so that values on a bin's border stay exact.
    b = F.least(F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # The bin list has ``bins`` rows, a parameter.
    out = all_bins.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    ).orderBy("bin")


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values from min to max.

    Bandwidth h = s n^(-1/5) with s the sample standard deviation; no rows when n < 2 or s = 0.

    Values are first summed up in cells an eighth of h wide. With z and t the distances of a grid point and of a value
    from the middle of the value's cell, in units of h, the kernel exp(-(z - t)^2 / 2) is exp(-z^2 / 2) exp(-t^2 / 2) times
    the series of (z t)^k / k!, so a cell needs only its sums of exp(-t^2 / 2) t^k. With nine terms each value's share is
    off by less than a millionth of itself within 12 h, and beyond that by less than 1e-30.
    """
    x = F.col(column).cast("double")
    vals = df.where(x.isNotNull())
    n, s, lo, hi = vals.agg(F.count(x), F.stddev_samp(x), F.min(x), F.max(x)).first()
    spark = df.sparkSession
    if n is None or n < 2 or not s or s <= 0:
        return small_table(spark, [], "point_idx int, x double, density double")
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    width = h / CELLS_PER_BANDWIDTH
    middle = F.lit(lo) + (F.col("cell") + 0.5) * width
    t = (F.col("v") - middle) / h
    cells = vals.select(x.alias("v"), F.floor((x - lo) / width).alias("cell")).groupBy("cell").agg(
        *[F.sum(F.exp(-0.5 * t * t) * F.pow(t, F.lit(k))).alias(f"m{k}") for k in range(KERNEL_TERMS)]
    )
    grid_x = F.lit(lo) + F.col("point_idx").cast("double") * F.lit(step)
    spread = cells.withColumn("point_idx", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    z = (grid_x - middle) / h
    series = sum((F.pow(z, F.lit(k)) * F.col(f"m{k}") / math.factorial(k) for k in range(1, KERNEL_TERMS)), F.col("m0"))
    near = F.when(F.abs(z) < 38, F.exp(-0.5 * z * z) * series).otherwise(0.0)
    dens = spread.groupBy("point_idx").agg((F.sum(near) / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density"))
    return dens.select(F.col("point_idx").cast("int"), grid_x.alias("x"), "density").orderBy("point_idx")
