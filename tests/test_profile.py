import numpy as np
import pytest

from zonegap.operators import profile, ranks


def column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double").repartition(5)


CASES = {
    "spread": np.random.default_rng(1).lognormal(3, 4, 3000),
    "two values": np.repeat([0.0, 1.0], 1500),
    "one hot value": np.concatenate([np.full(1000, 7.0), np.random.default_rng(2).normal(7, 1, 2000)]),
    "one": np.array([4.0]),
}


@pytest.mark.parametrize("name", CASES)
def test_quantiles_are_exact(spark, name, monkeypatch):
    values, shares = CASES[name], [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    # Few rows may be gathered and guesses are rough, so the search has to narrow its bounds first.
    monkeypatch.setattr(ranks, "ACCURACY", 20)
    found = ranks.quantiles(column(spark, [*map(float, values), None]), {"v": len(values)}, shares, few_rows=2)
    assert found["v"] == pytest.approx(np.quantile(values, shares), rel=1e-12)


def test_quantiles_of_nothing(spark):
    assert ranks.quantiles(column(spark, [None]), {"v": 0}, [0.5]) == {"v": [None]}
    row = profile.describe_columns(column(spark, [None]), ["v"]).first()
    assert tuple(row) == ("v", 0, None, None, None, None, None, None, None)


@pytest.mark.parametrize("name", ["two values", "one hot value", "spread"])
def test_density_equals_the_sum_over_all_values(spark, name):
    v = CASES[name]
    rows = profile.density_curve(column(spark, map(float, v)), "v", points=50).collect()
    h = v.std(ddof=1) * len(v) ** -0.2
    x = np.linspace(v.min(), v.max(), 50)
    full = np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
    assert [r["point_idx"] for r in rows] == list(range(50))
    assert [r["x"] for r in rows] == pytest.approx(x)
    assert [r["density"] for r in rows] == pytest.approx(full, rel=1e-6, abs=1e-30)


def test_no_density_of_a_constant(spark):
    assert profile.density_curve(column(spark, [2.0, 2.0]), "v").count() == 0
