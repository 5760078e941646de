import os

import duckdb

from zonegap.llm.url_rules import PAGE_URL_VERDICTS_SQL, judge_urls, page_url_verdicts

RULES = [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/", "block"), ("net", "/é", "block"), (None, "/", "block"), ("org", "", "block"), ("org", "", "allow")]
CASES = {
    "http://a.com/xyz": ("a.com/x", "block"),
    "http://A.COM/y?q=/x": ("com/", "allow"),
    "https://c.b.a.com/x": ("b.a.com/", "block"),
    "http://ba.com/x": ("com/", "allow"),
    "http://a.com": (None, "allow"),
    "http://a.com#/x": (None, "allow"),
    "http://x.net/école": ("net/é", "block"),
    "http://w.org": ("org", "block"),
    "a.com/x": (None, "allow"),
    "see\nhttp://a.com/x\nb://q": ("a.com/x", "block"),
    "": (None, "allow"),
    "://": (None, "allow"),
    "http://.com/": ("com/", "allow"),
    None: (None, "allow"),
}


def test_rules_and_precedence(spark):
    rows = [(i, url, f"keep{i}", "clash") for i, url in enumerate(CASES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, extra string, host string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "extra", "host", "path", "rule", "verdict"]
    found = got.collect()
    assert len(found) == len(rows)
    assert {r.url: (r.rule, r.verdict) for r in found} == CASES
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0


def test_pages_equal_plain_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    expected = sorted(con.execute(PAGE_URL_VERDICTS_SQL).fetchall(), key=str)
    got = page_url_verdicts(spark, folder).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == expected
