import math
import random

import pytest

from zonegap.llm import hard_negatives
from zonegap.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, vector array<float>, label int, score string"


def brute_force(rows, is_anchor):
    rows = [(i, v, label) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for a, anchor, label in whole:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, v, other in whole if i != a)
        for down, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(n, -s) for s, n, other in scored if other != label and 80 * -down <= 100 * -s <= 100 * -down]
            out += [(a, p, rank + 1, n, -down, s) for rank, (n, s) in enumerate(fit[:5])]
    return sorted(out)


def mined(spark, rows):
    return sorted(map(tuple, mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), "id % 10 = 0").collect()))


@pytest.mark.parametrize("grain", [1 / 64, 0.5])  # coarse vectors have many equal scores
def test_equals_brute_force(spark, grain, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 17)
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0.3, 0.6) / grain) * grain for _ in range(6)], rng.choice([1, 1, 1, 2, 3]), "x") for i in range(400)]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert mined(spark, rows) == expected


def test_odd_rows(spark):
    one = [1.0, 0.5]
    rows = [
        (0, one, 1, "x"), (1, one, 1, None), (2, one, 2, "x"), (3, one, 2, "x"), (None, one, 2, "x"), (4, None, 2, "x"), (5, one, None, "x"),
        (6, [1.0, None], 2, "x"), (7, [1.0, math.nan], 2, "x"), (8, [math.inf, 0.0], 2, "x"), (9, [1.0, 0.4], 2, "x"), (10, [-1.0, 0.0], 3, "x"), (20, [], 4, "x"),
    ]
    assert mined(spark, rows) == [(0, 1, rank + 1, n, 81920, s) for rank, (n, s) in enumerate([(2, 81920), (3, 81920), (9, 78592)])]
    assert mined(spark, rows[:1]) == []
    assert mined(spark, []) == []


def test_large_components_stay_exact(spark):
    rows = [(0, [2.0**20, 1.0], 1, ""), (1, [2.0**20, 1 / 256], 1, ""), (2, [2.0**20, 0.0], 2, ""), (3, [2.0**20, 1.0], 2, "")]
    assert mined(spark, rows) == brute_force(rows, lambda i: i == 0) == [(0, 1, 1, 2, 2**56 + 256, 2**56)]
    with pytest.raises(Exception, match="int too"):
        mined(spark, [(0, [2.0**40], 1, ""), (1, [2.0**40], 1, "")])
