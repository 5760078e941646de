"""Per-zone aggregates of the plain city tables: population, terrace surface, school count.

Each is one hash aggregate keyed by the zone code, with map-side partial aggregation, so a zone
holding a third of all rows costs one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonegap.functions.text import fill_zero, pad_code, parse_plain_decimal_or_zero, zone_from_number

ZONE_KEY = "arrondissement_code"
DEFAULT_PREFIX = "75"


def zone_population(census: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """x1_population: sum of P22_POP (missing counts 0) by zone, over communes with the prefix.

    Repeated rows count each time, as in the source.
    """
    com = pad_code(F.col("COM"), 5)
    kept = census.select(com.alias("com"), fill_zero(F.col("P22_POP")).alias("pop")).where(
        F.col("com").startswith(prefix)
    )
    return kept.groupBy(F.right("com", F.lit(2)).alias(ZONE_KEY)).agg(F.sum("pop").alias("x1_population"))


def terrace_surface(permits: DataFrame) -> DataFrame:
    """Each permit's zone code and declared surface (longueur x largeur, unparseable sides as 0)."""
    return permits.select(
        zone_from_number(F.col("arrondissement")).alias(ZONE_KEY),
        (parse_plain_decimal_or_zero(F.col("longueur")) * parse_plain_decimal_or_zero(F.col("largeur"))).alias(
            "surface"
        ),
    ).where(F.col(ZONE_KEY).isNotNull())


def zone_terrace_surface(permits: DataFrame) -> DataFrame:
    """x6_terrasse_surface_m2 per zone code; no prefix filter, so other departments fold into zones."""
    return terrace_surface(permits).groupBy(ZONE_KEY).agg(F.sum("surface").alias("x6_terrasse_surface_m2"))


def latest_school_rows(rolls: DataFrame) -> DataFrame:
    """Rows of each source file's greatest school year (taken before any code filter)."""
    dated = rolls.where(F.col("annee_scol").isNotNull())
    latest = dated.groupBy("source_file").agg(F.max("annee_scol").alias("annee_scol"))
    # One row per source file: a few rows at most, so a broadcast is always safe.
    return dated.join(F.broadcast(latest), ["source_file", "annee_scol"], "left_semi")


def zone_school_count(rolls: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """x7_school_count: rows per zone across the files at their own latest year, no deduplication."""
    latest = latest_school_rows(rolls.select("source_file", "annee_scol", "arr_insee"))
    kept = latest.where(F.col("arr_insee").isNotNull() & F.col("arr_insee").startswith(prefix))
    zone = F.right(pad_code(F.col("arr_insee"), 5), F.lit(2))
    return kept.groupBy(zone.alias(ZONE_KEY)).agg(F.count(F.lit(1)).alias("x7_school_count"))


def zone_codes_normalized(census: DataFrame, permits: DataFrame, rolls: DataFrame) -> DataFrame:
    """One row per distinct (source, raw code) with the zone code each file's rule gives it."""
    pop = census.select(F.lit("population").alias("source"), F.col("COM").alias("raw_code")).distinct()
    ter = permits.select(F.lit("terraces").alias("source"), F.col("arrondissement").alias("raw_code")).distinct()
    sch = rolls.select(F.lit("schools").alias("source"), F.col("arr_insee").alias("raw_code")).distinct()
    pop = pop.withColumn("zone_code", F.right(pad_code(F.col("raw_code"), 5), F.lit(2)))
    ter = ter.withColumn("zone_code", zone_from_number(F.col("raw_code")))
    sch = sch.withColumn("zone_code", pad_code(F.right(F.col("raw_code"), F.lit(2)), 2))
    return pop.unionByName(ter).unionByName(sch)


def key_set_diff(zones: DataFrame, observed: dict[str, DataFrame]) -> DataFrame:
    """Codes found on one side only: 'extra' (a source's code that is no zone) or 'absent' (a zone the source lacks)."""
    ref = zones.select(ZONE_KEY).distinct()
    out = None
    for source, df in observed.items():
        obs = df.select(ZONE_KEY).where(F.col(ZONE_KEY).isNotNull()).distinct()
        extra = obs.join(ref, ZONE_KEY, "left_anti").select(
            F.lit(source).alias("source"), F.lit("extra").alias("side"), ZONE_KEY
        )
        absent = ref.join(obs, ZONE_KEY, "left_anti").select(
            F.lit(source).alias("source"), F.lit("absent").alias("side"), ZONE_KEY
        )
        part = extra.unionByName(absent)
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect, tables registered under their names) for the per-zone aggregates.
# lpad truncates longer text there, so codes are padded to greatest(length, n).
ZONE_POPULATION_SQL = """
SELECT right(lpad(COM, CAST(greatest(length(COM), 5) AS INTEGER), '0'), 2) AS arrondissement_code,
       sum(coalesce(CASE WHEN isnan(P22_POP) THEN NULL ELSE P22_POP END, 0.0)) AS x1_population
FROM census_population
WHERE starts_with(lpad(COM, CAST(greatest(length(COM), 5) AS INTEGER), '0'), '75')
GROUP BY 1
"""

ZONE_TERRACE_SURFACE_SQL = r"""
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(arrondissement, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(arrondissement) AS DOUBLE) END AS code_num,
         CASE WHEN regexp_full_match(longueur, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
              THEN CAST(trim(longueur) AS DOUBLE) ELSE 0.0 END AS l,
         CASE WHEN regexp_full_match(largeur, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
              THEN CAST(trim(largeur) AS DOUBLE) ELSE 0.0 END AS w
  FROM terrace_permits
)
SELECT lpad(right(CAST(CAST(trunc(code_num) AS BIGINT) AS VARCHAR), 2), 2, '0') AS arrondissement_code,
       sum(l * w) AS x6_terrasse_surface_m2
FROM parsed
WHERE code_num IS NOT NULL
GROUP BY 1
"""

ZONE_SCHOOL_COUNT_SQL = """
WITH dated AS (SELECT * FROM school_rolls WHERE annee_scol IS NOT NULL),
latest AS (SELECT source_file, max(annee_scol) AS annee_scol FROM dated GROUP BY 1)
SELECT right(lpad(d.arr_insee, CAST(greatest(length(d.arr_insee), 5) AS INTEGER), '0'), 2) AS arrondissement_code,
       count(*) AS x7_school_count
FROM dated d JOIN latest l ON d.source_file = l.source_file AND d.annee_scol = l.annee_scol
WHERE d.arr_insee IS NOT NULL AND starts_with(d.arr_insee, '75')
GROUP BY 1
"""

ZONE_CODES_NORMALIZED_SQL = r"""
SELECT DISTINCT 'population' AS source, COM AS raw_code,
       right(lpad(COM, CAST(greatest(length(COM), 5) AS INTEGER), '0'), 2) AS zone_code
FROM census_population
UNION ALL
SELECT DISTINCT 'terraces', arrondissement,
       CASE WHEN regexp_full_match(arrondissement, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN lpad(right(CAST(CAST(trunc(CAST(trim(arrondissement) AS DOUBLE)) AS BIGINT) AS VARCHAR), 2), 2, '0')
       END
FROM terrace_permits
UNION ALL
SELECT DISTINCT 'schools', arr_insee, lpad(right(arr_insee, 2), CAST(greatest(length(right(arr_insee, 2)), 2) AS INTEGER), '0')
FROM school_rolls
"""
