import duckdb
import pytest

from zonegap.operators.profile import histogram
from zonegap.plans import layers


def test_coverage_gap_follows_the_inventory(spark, sf001):
    rows = {r.arrondissement_code: r for r in layers.zone_coverage_gap(spark, sf001).collect()}
    counts = {r[0]: r[1] for r in layers.zone_point_count(spark, sf001).collect()}
    zones = {r.arrondissement_code: r for r in layers.build_zones(spark, sf001).collect()}
    known = dict(duckdb.sql(f"SELECT code_insee, sum(bins) FROM '{sf001}/bin_inventory.parquet' WHERE bins IS NOT NULL GROUP BY 1").fetchall())
    assert rows.keys() == zones.keys()
    with_total = [z for z in zones if known.get(zones[z].code_insee) is not None]
    total = sum(known[zones[z].code_insee] for z in with_total)
    city_coverage = sum(counts.get(z, 0) for z in with_total) / total
    city_density = total / sum(zones[z].area_m2 / 1e6 for z in with_total)
    for z, r in rows.items():
        expected = known.get(zones[z].code_insee)
        assert (r.observed_count, r.known_total) == (counts.get(z, 0), expected)
        if not expected:
            assert r.coverage is None and r.mapping_gap is None
            continue
        assert r.missing_count == expected - r.observed_count
        assert r.coverage == pytest.approx(r.observed_count / expected)
        assert r.mapping_gap == (r.coverage < city_coverage)
        assert r.true_scarcity == (expected / (zones[z].area_m2 / 1e6) < city_density)


def test_equal_values_fall_in_the_middle_bin(spark):
    df = spark.createDataFrame([(7,), (7,), (None,)], "v int")
    found = histogram(df, "v", bins=30).collect()
    assert {r.bin: r["count"] for r in found if r["count"]} == {16: 2}
    assert found[0].bin_lo == 6.5
