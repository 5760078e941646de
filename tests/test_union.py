import random

import pytest

from zonegap.operators.spatial import RegionLayer, dissolve_edges, point_in_regions, region_moments

STEP = 0.003


def dissolved(spark, rings):
    """Union of rings of grid points, all in one region, as edges in steps of the grid."""
    rows = [("z", *[float(v) * STEP for v in (*a, *b)]) for ring in rings for a, b in zip(ring, ring[1:] + ring[:1])]
    return dissolve_edges(spark.createDataFrame(rows, "k string, ax double, ay double, bx double, by double"))


def area(edges):
    row = region_moments(edges, 0.0, 0.0).first()
    return row.a2 / 2 / STEP**2


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


@pytest.mark.parametrize("seed", range(4))
def test_overlapping_boxes_cover_what_their_cells_do(spark, seed):
    rng = random.Random(seed)
    boxes = []
    for _ in range(12):
        x, y = rng.randint(0, 9), rng.randint(0, 9)
        boxes.append((x, y, x + rng.randint(1, 5), y + rng.randint(1, 5)))
    boxes.append(boxes[0])  # the same outline twice
    cells = {(x, y) for x0, y0, x1, y1 in boxes for x in range(x0, x1) for y in range(y0, y1)}
    edges = dissolved(spark, [box(*b) for b in boxes]).persist()
    assert area(edges) == pytest.approx(len(cells), rel=1e-9)
    probes = spark.createDataFrame([(x, y, (x + 0.5) * STEP, (y + 0.37) * STEP) for x in range(-1, 16) for y in range(-1, 16)], "i int, j int, x double, y double")
    found = {(r.i, r.j) for r in point_in_regions(probes, RegionLayer(edges), "x", "y", "zone").where("zone is not null").collect()}
    assert found == cells


def test_extra_vertex_on_a_shared_border_cancels(spark):
    slanted = [(0, 0), (3, 1), (3, 4), (0, 4)]
    below = [(0, 0), (1, -2), (3, 1), (1.5, 0.5)]  # one vertex more on the slanted border
    edges = dissolved(spark, [slanted, below])
    assert edges.count() == 5
    assert area(edges) == pytest.approx(10.5 + 3.5, rel=1e-9)


def test_slanted_overlap_is_counted_once(spark):
    diamond = [(2, 0), (4, 2), (2, 4), (0, 2)]
    edges = dissolved(spark, [diamond, box(2, 1, 6, 3)])
    assert area(edges) == pytest.approx(8 + 8 - 3, rel=1e-9)


def test_hole_between_members_stays(spark):
    ring = [box(0, 0, 3, 1), box(2, 1, 3, 3), box(0, 2, 2, 3), box(0, 1, 1, 2)]
    assert area(dissolved(spark, ring)) == pytest.approx(8, rel=1e-9)
