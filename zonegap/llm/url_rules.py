"""URL rules by hashed expressions: which rule of a block and allow list fits each URL.

A URL is expanded into expressions: each suffix of its host at a dot, with each prefix of its path whose
length some rule has. Rules are met by an equi-join on the first bytes of the expression's digest, so the
rule side can be stored and shipped as short prefixes; a hit counts only after the full digests agree. Of
the rules that fit, the longest wins. Equal URLs are judged once, so a host or page that fills a large part
of the table does not fill a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_HEX = 8

#: Host, path and verdict of the default rules.
DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, lengths: Column) -> Column:
    """All host suffixes of a URL joined with all path prefixes of the given lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(lengths, lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(fitting, lambda n: F.struct(s.alias("host"), F.substring(path, F.lit(1), n).alias("path")))))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The table with columns host, path, rule and verdict (input columns of these names are replaced).

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains when the URL's path starts
    with the rule's path. The longest rule wins: the longest host, then the longest path; of two equal rules
    with different verdicts, block. URLs that no rule fits, null URLs and texts without ``://`` get the
    default verdict and a null rule. Rules with a null part are ignored.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parted = pages.select(*[F.col(c) for c in own], url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    listed = rules.select("host", "path", "verdict").dropna().withColumn("digest", _digest(F.col("host"), F.col("path"))).withColumn("prefix", F.substring("digest", 1, PREFIX_HEX))
    sizes = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())  # at most the longest path
    lengths = F.array(*map(F.lit, sizes)).cast("array<int>")

    urls = parted.select("host", "path").where("host <> ''").distinct()
    expanded = urls.select(F.col("host").alias("url_host"), F.col("path").alias("url_path"), F.explode(_expressions(F.col("host"), F.col("path"), lengths)).alias("e"))
    asked = expanded.select("url_host", "url_path", _digest(F.col("e.host"), F.col("e.path")).alias("asked")).withColumn("prefix", F.substring("asked", 1, PREFIX_HEX))
    hits = asked.join(listed, "prefix").where(F.col("asked") == F.col("digest"))
    rank = F.struct(F.length("host"), F.length("path"), (F.col("verdict") == "block").alias("blocks"))
    best = hits.groupBy("url_host", "url_path").agg(F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), rank).alias("best"))

    judged = parted.join(best, (F.col("host") == F.col("url_host")) & (F.col("path") == F.col("url_path")), "left")
    return judged.select(*own, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), rules).drop("url")


#: The same verdicts in plain SQL over a table ``pages``, comparing every URL with every rule.
PAGE_URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
  SELECT page_id,
         CASE WHEN url LIKE '%://%' THEN translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE '' END AS host,
         CASE WHEN url LIKE '%://%' THEN regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1) ELSE '' END AS path
  FROM pages
)
SELECT p.page_id, p.host, p.path,
       (SELECT r.host || r.path FROM rules r
        WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
        ORDER BY length(r.host) DESC, length(r.path) DESC LIMIT 1) AS rule,
       coalesce((SELECT r.verdict FROM rules r
        WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
        ORDER BY length(r.host) DESC, length(r.path) DESC LIMIT 1), 'allow') AS verdict
FROM parts p
"""
