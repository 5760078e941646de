import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonegap.operators import changes, landing
from zonegap.operators.nearest import block_width, cell_pyramid, look_around, nearest_distance
from zonegap.plans import layers, map_history
from zonegap.sources.schemas import OSM_NODES

START = datetime(2026, 1, 1)


def places(spark, points):
    return spark.createDataFrame(points, "x double, y double")


@pytest.mark.parametrize("spread", [5.0, 900.0, 3e5, 2e7])
def test_nearest_distance_equals_brute_force(spark, spread):
    rng = random.Random(7)
    crowd = [(rng.gauss(7e5, spread), rng.gauss(6.8e6, spread)) for _ in range(400)]
    ring = [(7e5 + 5000 * math.cos(a), 6.8e6 + 5000 * math.sin(a)) for a in range(60)]  # all about as far from the middle
    targets = crowd[:200] + ring + [(-8.0, 64.0), (-8.0, 64.0)]
    asked = crowd[150:] + [(7e5, 6.8e6), (-3e6, -2e6), (0.0, 64.0), (0.0, 64.0)]
    got = {(r.x, r.y): r.distance for r in nearest_distance(places(spark, asked), places(spark, targets)).collect()}
    t = np.array(targets)
    assert len(got) == len(set(asked))
    for p, d in got.items():
        assert d == pytest.approx(np.hypot(*(t - p).T).min(), abs=1e-6)


def test_most_places_are_settled_by_the_points_around_them(spark):
    rng = random.Random(3)
    spread = [(rng.uniform(0, 3000), rng.uniform(0, 3000)) for _ in range(2000)]
    crowd = [(9000 + rng.random(), 9000 + rng.random()) for _ in range(300)]  # more than a block may list
    points = places(spark, spread + crowd)
    assert block_width(2300, cell_pyramid(points)) in (64.0, 128.0, 256.0)
    asked = [(rng.uniform(200, 2800), rng.uniform(200, 2800)) for _ in range(500)] + [(9000.5, 9000.5)]
    rows = look_around(places(spark, asked), points, 256.0).collect()
    settled = [r for r in rows if r.settled]
    assert len(rows) == 501 and len(settled) >= 480 and all(r.x < 9000 for r in settled)
    for r in settled:
        assert r.distance == pytest.approx(min(math.hypot(x - r.x, y - r.y) for x, y in spread), rel=1e-12)


def test_nearest_distance_without_targets(spark):
    assert nearest_distance(places(spark, [(1.0, 2.0)]), places(spark, [])).count() == 0
    assert nearest_distance(places(spark, [(None, 2.0)]), places(spark, [(1.0, None), (1.0, 1.0)])).count() == 0


def test_the_pyramid_ends_where_few_cells_are_left(spark):
    town = places(spark, [(37.0 * i, 41.0 * j) for i in range(50) for j in range(50)])
    assert [cells for _, cells in cell_pyramid(town)] == [2500, 29 * 32, 4 * 4]
    assert [cells for _, cells in cell_pyramid(places(spark, []))] == [0]


def test_no_search_when_the_points_around_settle_every_place(spark):
    grid = [(10.0 * i, 10.0 * j) for i in range(40) for j in range(40)]
    asked = [(x + 3, y + 4) for x, y in grid if 100 < min(x, y) and max(x, y) < 300]
    found = nearest_distance(places(spark, asked + asked[:9] + [(None, 1.0), (1.0, None)]), places(spark, grid + grid[:9] + [(None, 1.0)]))
    assert "explode(cells" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [(x, y, 5.0) for x, y in sorted(asked)]


def made_up_fetches(seed):
    """Fetches with repeats, late exact copies, gaps and elements without coordinates, made up for the test."""
    rng, rows = random.Random(seed), []
    for area, query in [("A", "waste_basket"), ("A", "commerce"), ("B", "waste_basket")]:
        for day in range(4):
            for pos in range(rng.choice([0, 6, 9])):
                lat = rng.choice([1.0, 2.0, None])
                tags = rng.choice([None, {}, {"amenity": "waste_basket"}, {"amenity": "waste_basket", "name": "É"}])
                rows.append((area, query, START + timedelta(days=day), pos, rng.choice(["node", "way"]), rng.randint(1, 5), lat, 3.0, None, tags, rng.randint(1, 9), START))
        rows.append((area, query, START + timedelta(days=5), 0, "node", 9, None, None, None, None, 1, START))  # a fetch without points
        rows.append((area, query, START + timedelta(days=6), 0, "node", 1, 1.0, 3.0, None, {}, 1, START))
    return rows + rng.sample(rows, 10)


def states(rows):
    """Each fetch's elements, by (area, query) and time."""
    found = {}
    for r in sorted(rows, key=lambda r: r[3]):
        fetch = found.setdefault(r[:2], {}).setdefault(r[2], {})
        if r[6] is not None:
            fetch.setdefault((r[4], r[5]), (r[6], r[7], r[9] or {}))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_changes_equal_a_plain_comparison_and_replay(spark, seed):
    rows = made_up_fetches(seed)
    nodes = spark.createDataFrame(rows, OSM_NODES)
    got = changes.element_changes(nodes).collect()
    expected, replayed = set(), {}
    for pair, by_time in states(rows).items():
        times = sorted(by_time)
        for old, new in zip(times, times[1:]):
            a, b = by_time[old], by_time[new]
            for e in a.keys() | b.keys():
                change = "added" if e not in a else "removed" if e not in b else "changed"
                if a.get(e) != b.get(e):
                    moved, retagged = (a[e][:2] != b[e][:2], a[e][2] != b[e][2]) if change == "changed" else (None, None)
                    expected.add((*pair, new, *e, change, moved, retagged, *(b.get(e) or a[e])[:2]))
        replayed[pair] = {e: s[:2] for e, s in by_time[times[0]].items()}
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
    for r in sorted(got, key=lambda r: r.fetched_at):
        state, key = replayed[r.area_name, r.query_name], (r.osm_type, r.osm_id)
        if r.change == "removed":
            del state[key]
        else:
            state[key] = (r.lat, r.lon)
    latest = {(r.area_name, r.query_name, r.osm_type, r.osm_id): (r.lat, r.lon) for r in landing.land_map_points(nodes).collect()}
    assert {(*pair, *e): s for pair, state in replayed.items() for e, s in state.items()} == latest


def test_changes_move_the_rows_of_the_fetches_once(spark):
    found = changes.element_changes(spark.createDataFrame(made_up_fetches(1), OSM_NODES))
    found.collect()
    ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("InMemoryRelation")[0]
    assert ran.count("Exchange hashpartitioning") == 1


def test_changes_of_elements_with_null_keys(spark):
    def row(day, area, number, lat, tags):  # made up for the test
        return (area, "commerce", START + timedelta(days=day), 0, None, number, lat, 3.0, None, tags, 1, START)

    rows = [row(0, "A", None, 1.0, None), row(1, "A", None, 2.0, {}), row(1, "A", 7, 1.0, {"name": None}), row(2, "A", None, 2.0, {"name": ""})]
    rows += [row(0, None, 1, 1.0, None), row(1, None, 1, 2.0, None)]  # fetches of no area are not compared
    got = {tuple(r)[2:] for r in changes.element_changes(spark.createDataFrame(rows, OSM_NODES)).collect()}
    first, second = START + timedelta(days=1), START + timedelta(days=2)
    assert got == {
        (first, None, None, "changed", True, False, 2.0, 3.0), (first, None, 7, "added", None, None, 1.0, 3.0),
        (second, None, None, "changed", False, True, 2.0, 3.0), (second, None, 7, "removed", None, None, 1.0, 3.0),
    }


def test_latest_counts_of_the_trend_are_the_zone_counts(spark, sf0001):
    trend = map_history.zone_trend(spark, sf0001).toPandas().sort_values("fetched_at")
    steps = trend.groupby(["arrondissement_code", "area_name"])["target_count"].diff()
    assert (steps.fillna(-99) == trend["change"].astype(float).fillna(-99)).all()
    last = trend.groupby(["arrondissement_code", "area_name"]).last().groupby("arrondissement_code")["target_count"].sum()
    counted = {r[0]: r[1] for r in layers.zone_point_count(spark, sf0001).collect()}
    assert {k: v for k, v in last.items() if v} == counted


def test_distances_of_the_tables(spark, sf0001):
    got = map_history.distance_to_nearest_target(spark, sf0001)
    assert "to_json" not in got._jdf.queryExecution().executedPlan().toString()  # the text of all tags is not worked out
    keys = got.select("area_name", "query_name", "osm_type", "osm_id")
    expected = layers.commerce_points(spark, sf0001).count() + layers.transport_points(spark, sf0001).count()
    assert got.count() == keys.distinct().count() == expected
    assert got.where(F.col("nearest_m").isNull() | (F.col("nearest_m") < 0)).isEmpty()
    zoned = {tuple(r) for r in layers.point_in_zone(spark, sf0001).collect()}
    assert {tuple(r)[:5] for r in got.collect()} <= zoned
