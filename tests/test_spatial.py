"""Hand-made geometry cases near (2.3E, 48.8N): zone A = [x0, x0+w] x [y0, y0+w], B east of A."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from zonegap.functions.geometry import LAMBERT93, WGS84, polygon_area, polygon_from_geojson, project_polygon
from zonegap.operators import spatial, zones
from zonegap.operators.spatial import _runs, line_segments

X0, Y0, W = 2.30, 48.80, 0.02


def rect(x1, y1, x2, y2, hole=None):
    rings = [[[x1, y1], [x2, y1], [x2, y2], [x1, y2], [x1, y1]]]
    if hole:
        hx1, hy1, hx2, hy2 = hole
        rings.append([[hx1, hy1], [hx1, hy2], [hx2, hy2], [hx2, hy1], [hx1, hy1]])
    return json.dumps({"type": "Polygon", "coordinates": rings})


def polygons(spark, rows, key="k"):
    df = spark.createDataFrame(rows, f"{key} string, g string")
    return df.select(key, polygon_from_geojson(F.col("g")).alias("geometry"))


def zone_layer(spark, cell_size=0.004):
    zs = polygons(spark, [("A", rect(X0, Y0, X0 + W, Y0 + W)), ("B", rect(X0 + W, Y0, X0 + 2 * W, Y0 + W))])
    return spatial.RegionLayer(spatial.polygon_edges(zs, "k", "geometry"), cell_size=cell_size)


def l93_area(spark, text):
    df = spark.createDataFrame([(text,)], "g string")
    return df.select(polygon_area(project_polygon(polygon_from_geojson(F.col("g")), LAMBERT93, WGS84))).first()[0]


def test_point_in_zone_strict(spark):
    layer = zone_layer(spark)
    pts = spark.createDataFrame(
        [(1, X0 + W / 2, Y0 + W / 2), (2, X0 + W, Y0 + W / 2), (3, X0 + 9, Y0 + 9), (4, X0 + 1.5 * W, Y0 + W / 4),
         (5, X0, Y0), (6, X0 + W / 2, Y0 + W)],
        "id int, x double, y double",
    )
    got = {r["id"]: r["z"] for r in spatial.point_in_regions(pts, layer, "x", "y", "z").collect()}
    assert got == {1: "A", 2: None, 3: None, 4: "B", 5: None, 6: None}


def test_dissolve_inner_border_point_counts(spark):
    tr = polygons(spark, [("A", rect(X0, Y0, X0 + W, Y0 + W)), ("B", rect(X0 + W, Y0, X0 + 2 * W, Y0 + W))])
    edges = spatial.polygon_edges(tr.withColumn("z", F.lit("Z")), "z", "geometry")
    merged = spatial.RegionLayer(spatial.dissolve_edges(edges))
    assert merged.edges.count() == 6
    pts = spark.createDataFrame([(1, X0 + W, Y0 + W / 2)], "id int, x double, y double")
    assert spatial.point_in_regions(pts, merged, "x", "y", "z").first()["z"] == "Z"
    area = zones.edges_area_m2(merged.edges).first()["area_m2"]
    ring = [[X0, Y0], [X0 + W, Y0], [X0 + 2 * W, Y0], [X0 + 2 * W, Y0 + W], [X0 + W, Y0 + W], [X0, Y0 + W], [X0, Y0]]
    expected = l93_area(spark, json.dumps({"type": "Polygon", "coordinates": [ring]}))
    assert math.isclose(area, expected, rel_tol=1e-9)


def _line_rows(spark, rows):
    df = spark.createDataFrame(rows, "id string, coords array<array<double>>")
    return df.select("id", F.transform("coords", lambda c: F.struct(c[0].alias("x"), c[1].alias("y"))).alias("line"))


def _km(spark, a, b):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "x0 double, y0 double, x1 double, y1 double")
    return df.select(spatial.projected_length(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"))).first()[0] / 1000


def test_clip_lines_cross_border_and_along_border(spark):
    layer = zone_layer(spark)
    ym = Y0 + W / 2
    lines = _line_rows(spark, [
        ("cross", [[X0 + W / 2, ym], [X0 + 1.5 * W, ym]]),
        ("border", [[X0 + W, Y0], [X0 + W, Y0 + W]]),
        ("retrace", [[X0 + 0.2 * W, ym], [X0 + 0.8 * W, ym], [X0 + 0.2 * W, ym]]),
    ])
    got = {(r["id"], r["region"]): r["length_km"] for r in spatial.clip_lines(lines, layer, "line", ["id"]).collect()}
    assert math.isclose(got[("cross", "A")], _km(spark, (X0 + W / 2, ym), (X0 + W, ym)), rel_tol=1e-9)
    assert math.isclose(got[("cross", "B")], _km(spark, (X0 + W, ym), (X0 + 1.5 * W, ym)), rel_tol=1e-9)
    border = _km(spark, (X0 + W, Y0), (X0 + W, Y0 + W))
    assert math.isclose(got[("border", "A")], border, rel_tol=1e-9)
    assert math.isclose(got[("border", "B")], border, rel_tol=1e-9)
    assert math.isclose(got[("retrace", "A")], _km(spark, (X0 + 0.2 * W, ym), (X0 + 0.8 * W, ym)), rel_tol=1e-9)
    assert ("retrace", "B") not in got


def test_clip_lines_same_for_any_cell_size(spark):
    lines = _line_rows(spark, [("diag", [[X0 - 0.001, Y0 - 0.002], [X0 + 2 * W + 0.003, Y0 + W + 0.001],
                                          [X0 + 0.5 * W, Y0 + 0.3 * W]])])
    results = []
    for h in (0.0007, 0.004, 0.05):
        out = spatial.clip_lines(lines, zone_layer(spark, h), "line", ["id"]).collect()
        results.append({r["region"]: r["length_km"] for r in out})
    for other in results[1:]:
        assert other.keys() == results[0].keys()
        for k in other:
            assert math.isclose(other[k], results[0][k], rel_tol=1e-7)


def test_clip_polygon_areas(spark):
    layer = zone_layer(spark)
    half_a = rect(X0 + W / 2, Y0, X0 + W, Y0 + W / 2)
    half_b = rect(X0 + W, Y0, X0 + 1.5 * W, Y0 + W / 2)
    straddle = rect(X0 + W / 2, Y0, X0 + 1.5 * W, Y0 + W / 2)
    holed = rect(X0, Y0, X0 + W, Y0 + W, hole=(X0 + 0.25 * W, Y0 + 0.25 * W, X0 + 0.75 * W, Y0 + 0.75 * W))
    outside = rect(X0 + 5, Y0 + 5, X0 + 5.01, Y0 + 5.01)
    green = spark.createDataFrame(
        [(1, straddle), (2, straddle), (3, holed), (4, outside)], "gid long, g string"
    ).select("gid", polygon_from_geojson(F.col("g")).alias("geometry"))
    got = {(r["gid"], r["region"]): r["area_m2"]
           for r in spatial.clip_polygon_areas(green, "gid", "geometry", layer).collect()}
    for gid in (1, 2):
        assert math.isclose(got[(gid, "A")], l93_area(spark, half_a), rel_tol=1e-7)
        assert math.isclose(got[(gid, "B")], l93_area(spark, half_b), rel_tol=1e-7)
    assert math.isclose(got[(3, "A")], l93_area(spark, holed), rel_tol=1e-7)
    assert (3, "B") not in got and (4, "A") not in got and (4, "B") not in got


def _ray_inside(px, py, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        if (y1 > py) != (y2 > py):
            xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
            if px < xi:
                inside = not inside
    return inside


def test_point_in_concave_zone_against_brute_force(spark):
    ring = [[2.30, 48.80], [2.36, 48.80], [2.36, 48.86], [2.33, 48.83], [2.30, 48.86], [2.30, 48.80]]
    zs = spark.createDataFrame([("C", json.dumps({"type": "Polygon", "coordinates": [ring]}))], "k string, g string")
    layer = spatial.RegionLayer(
        spatial.polygon_edges(zs.select("k", polygon_from_geojson(F.col("g")).alias("geometry")), "k", "geometry"),
        cell_size=0.003,
    )
    rng = np.random.default_rng(7)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(rng.uniform(2.29, 2.37, 400), rng.uniform(48.79, 48.87, 400)))]
    df = spark.createDataFrame(pts, "id int, x double, y double")
    got = {r["id"]: r["z"] for r in spatial.point_in_regions(df, layer, "x", "y", "z").collect()}
    for i, x, y in pts:
        assert (got[i] == "C") == _ray_inside(x, y, ring)


def _zone_edges_from_raw(tracts_path, prefix="75"):
    """Edges of every zone's tracts, straight from the raw GeoJSON text (no Spark geometry code)."""
    import pyarrow.parquet as pq

    edges = {}
    for row in pq.read_table(tracts_path, columns=["code_insee", "geometry"]).to_pylist():
        code = (row["code_insee"] or "").zfill(5)
        if not code.startswith(prefix) or not row["geometry"]:
            continue
        g = json.loads(row["geometry"])
        polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        for poly in polys:
            for ring in poly:
                pts = np.asarray(ring, dtype=float)
                seg = np.hstack([pts[:-1], pts[1:]])
                edges.setdefault(code[-2:], []).append(seg[np.any(pts[:-1] != pts[1:], axis=1)])
    return {z: np.vstack(e) for z, e in edges.items()}


def _strictly_inside(edges, x, y):
    """Ray-casting parity over all tract edges of a zone; a point on an unshared edge is outside.

    Edges shared by two tracts of the zone appear twice, so they cancel in the parity, and a point
    on one of them is inside.
    """
    ax, ay, bx, by = edges.T
    cross = ((ay > y) != (by > y)) & (x < ax + (y - ay) * (bx - ax) / np.where(by == ay, 1.0, by - ay))
    if cross.sum() % 2 == 0:
        return False
    on = (np.abs((bx - ax) * (y - ay) - (by - ay) * (x - ax)) == 0) & (np.minimum(ax, bx) <= x) & (
        x <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= y) & (y <= np.maximum(ay, by))
    if not on.any():
        return True
    keys = [tuple(sorted([(a, b), (c, d)])) for a, b, c, d in edges[on]]
    shared = {k for k in keys if sum(1 for e in edges if tuple(sorted([(e[0], e[1]), (e[2], e[3])])) == k) > 1}
    return all(k in shared for k in keys)


def test_zone_point_count_against_brute_force_on_tables(spark, sf001):
    from zonegap.plans import layers

    zones_edges = _zone_edges_from_raw(f"{sf001}/iris_tracts.parquet")
    points = layers.target_points(spark, sf001).select("lon", "lat").collect()
    expected = {}
    for p in points:
        for zone, e in zones_edges.items():
            if _strictly_inside(e, p["lon"], p["lat"]):
                expected[zone] = expected.get(zone, 0) + 1
                break
    got = {r["arrondissement_code"]: r["target_count"] for r in layers.zone_point_count(spark, sf001).collect()}
    assert got == expected and sum(expected.values()) > 0


def _l93(lon, lat):
    """Lambert-93 in NumPy, from the published cone constants (independent of the column code)."""
    from zonegap.functions.geometry import L93_C, L93_E, L93_LON0, L93_N, L93_X0, L93_YS

    phi = np.radians(lat)
    es = L93_E * np.sin(phi)
    t = np.tan(np.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (L93_E / 2)
    r = L93_C * t**L93_N
    theta = L93_N * np.radians(lon - L93_LON0)
    return L93_X0 + r * np.sin(theta), L93_YS - r * np.cos(theta)


def _cut_params(a, b, cuts, tol=1e-12):
    """Parameters t in (0, 1) where segment a-b meets the segments in ``cuts`` (crossing, touching or overlapping)."""
    d = b - a
    c, e = cuts[:, :2], cuts[:, 2:]
    f = e - c
    den = d[0] * f[:, 1] - d[1] * f[:, 0]
    ac = c - a
    out = []
    par = np.abs(den) <= tol * np.hypot(*d) * np.hypot(f[:, 0], f[:, 1])
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (ac[:, 0] * f[:, 1] - ac[:, 1] * f[:, 0]) / den
        s = (ac[:, 0] * d[1] - ac[:, 1] * d[0]) / den
    hit = ~par & (t > -tol) & (t < 1 + tol) & (s > -tol) & (s < 1 + tol)
    out.extend(t[hit])
    # Parallel and on the same line: the overlap ends are cuts.
    coll = par & (np.abs(ac[:, 0] * d[1] - ac[:, 1] * d[0]) <= tol * np.hypot(*d) ** 2 + 1e-24)
    dd = d @ d
    for p in np.vstack([c[coll], e[coll]]):
        out.append((p - a) @ d / dd)
    return [x for x in out if tol < x < 1 - tol]


def _closed_contains(edges, x, y, tol=1e-11):
    """Inside or on the boundary of a zone, by distance to its edges and ray-casting parity."""
    ax, ay, bx, by = edges.T
    dx, dy = bx - ax, by - ay
    u = np.clip(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy), 0, 1)
    if np.min(np.hypot(ax + u * dx - x, ay + u * dy - y)) <= tol:
        return True
    cross = ((ay > y) != (by > y)) & (x < ax + (y - ay) * dx / np.where(dy == 0, 1.0, dy))
    return cross.sum() % 2 == 1


def test_clip_lines_against_brute_force_on_tables(spark, sf001):
    from zonegap.plans import common, layers

    zones_edges = _zone_edges_from_raw(f"{sf001}/iris_tracts.parquet")
    all_edges = np.vstack(list(zones_edges.values()))
    expected = {}
    for row in common.roads(spark, sf001).select("area_name", "osm_id", "geometry").collect():
        pts = np.array([(p["x"], p["y"]) for p in row["geometry"]], dtype=float)
        if len(pts) < 2:
            continue
        own = np.hstack([pts[:-1], pts[1:]])
        own = own[np.any(own[:, :2] != own[:, 2:], axis=1)]
        cuts = np.vstack([all_edges, own])
        pieces = {}
        for a, b in zip(own[:, :2], own[:, 2:]):
            ts = sorted({0.0, 1.0, *_cut_params(a, b, cuts)})
            for t0, t1 in zip(ts[:-1], ts[1:]):
                p, q = a + t0 * (b - a), a + t1 * (b - a)
                # A stretch the line runs twice, either way, is the same piece once.
                pieces.setdefault(tuple(sorted([tuple(np.round(p, 10)), tuple(np.round(q, 10))])), (p, q))
        for p, q in pieces.values():
            mx, my = (p[0] + q[0]) / 2, (p[1] + q[1]) / 2
            (x0, x1), (y0, y1) = _l93(np.array([p[0], q[0]]), np.array([p[1], q[1]]))
            km = float(np.hypot(x1 - x0, y1 - y0)) / 1000.0
            for zone, e in zones_edges.items():
                if km > 0 and _closed_contains(e, mx, my):
                    key = (row["area_name"], row["osm_id"], zone)
                    expected[key] = expected.get(key, 0.0) + km
    got = {
        (r["area_name"], r["osm_id"], r["arrondissement_code"]): r["length_km"]
        for r in layers.clip_lines(spark, sf001).collect()
    }
    assert set(got) == set(expected) and len(expected) > 0
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-9), k
    per_zone = {}
    for (_, _, zone), v in expected.items():
        per_zone[zone] = per_zone.get(zone, 0.0) + v
    totals = {r["arrondissement_code"]: r["x5_road_length_km"] for r in layers.zone_line_length(spark, sf001).collect()}
    assert totals == pytest.approx(per_zone, rel=1e-6)


def _y_at(edges, x):
    ax, ay, bx, by = edges.T
    return ay + (x - ax) * (by - ay) / (bx - ax)


def _intervals(edges, x):
    """Even-odd cross-section of a set of rings at x: pairs of (lower edge, upper edge) row indices."""
    live = np.nonzero((np.minimum(edges[:, 0], edges[:, 2]) < x) & (x < np.maximum(edges[:, 0], edges[:, 2])))[0]
    order = live[np.argsort(_y_at(edges[live], x))]
    return list(zip(order[0::2], order[1::2]))


def _slab_intersection_area(a_edges, b_edges):
    """Lambert-93 area of the intersection of two even-odd ring sets, by vertical slabs.

    Slab bounds are every vertex x and every crossing of an a-edge with a b-edge, so inside a slab
    each interval end follows one edge, and the intersection is a union of trapezoids. A trapezoid
    corner is placed on the projected chord between the true vertices of its edge (edge ends and
    crossings with the other ring set, vertical edges included), so the cuts add no bend of their own.
    """
    a_all, b_all = a_edges, b_edges
    a_edges, b_edges = a_all[a_all[:, 0] != a_all[:, 2]], b_all[b_all[:, 0] != b_all[:, 2]]
    xs = {*a_edges[:, 0], *a_edges[:, 2]}
    lo_x, hi_x = min(xs), max(xs)
    near = b_all[(np.maximum(b_all[:, 0], b_all[:, 2]) >= lo_x) & (np.minimum(b_all[:, 0], b_all[:, 2]) <= hi_x)]
    xs |= {x for x in (*near[:, 0], *near[:, 2]) if lo_x <= x <= hi_x}
    for a, b in zip(a_edges[:, :2], a_edges[:, 2:]):
        for t in _cut_params(a, b, near):
            xs.add(a[0] + t * (b[0] - a[0]))
    xs = sorted(xs)
    vertices = {}

    def corner(edge, other, x):
        key = tuple(edge)
        if key not in vertices:
            a, b = edge[:2], edge[2:]
            ts = np.array(sorted({0.0, 1.0, *_cut_params(a, b, other)}))
            pts = a + ts[:, None] * (b - a)
            vertices[key] = (ts, *_l93(pts[:, 0], pts[:, 1]))
        ts, ex, ny = vertices[key]
        t = (x - edge[0]) / (edge[2] - edge[0])
        i = min(max(np.searchsorted(ts, t) - 1, 0), len(ts) - 2)
        w = (t - ts[i]) / (ts[i + 1] - ts[i])
        return ex[i] + w * (ex[i + 1] - ex[i]), ny[i] + w * (ny[i + 1] - ny[i])

    total = 0.0
    for xl, xr in zip(xs[:-1], xs[1:]):
        if xr <= xl:
            continue
        xm = (xl + xr) / 2
        for alo, ahi in _intervals(a_edges, xm):
            for blo, bhi in _intervals(b_edges, xm):
                ya_lo, yb_lo = _y_at(a_edges[[alo]], xm)[0], _y_at(b_edges[[blo]], xm)[0]
                ya_hi, yb_hi = _y_at(a_edges[[ahi]], xm)[0], _y_at(b_edges[[bhi]], xm)[0]
                if min(ya_hi, yb_hi) <= max(ya_lo, yb_lo):
                    continue
                lo = (a_edges[alo], b_all) if ya_lo >= yb_lo else (b_edges[blo], a_all)
                hi = (a_edges[ahi], b_all) if ya_hi <= yb_hi else (b_edges[bhi], a_all)
                quad = [corner(*lo, xl), corner(*lo, xr), corner(*hi, xr), corner(*hi, xl)]
                ex = np.array([q[0] for q in quad]) - quad[0][0]
                ny = np.array([q[1] for q in quad]) - quad[0][1]
                total += 0.5 * abs(np.dot(ex, np.roll(ny, -1)) - np.dot(np.roll(ex, -1), ny))
    return total


def _outer_edges(edges):
    """A zone's outline: tract edges shared by two of its tracts cancel."""
    keys = [tuple(sorted([(a, b), (c, d)])) for a, b, c, d in edges]
    seen = {}
    for k in keys:
        seen[k] = seen.get(k, 0) + 1
    return edges[np.array([seen[k] % 2 == 1 for k in keys])]


def test_clip_polygons_against_slab_decomposition_on_tables(spark, sf001):
    from zonegap.plans import common, layers

    zones_edges = {z: _outer_edges(e) for z, e in _zone_edges_from_raw(f"{sf001}/iris_tracts.parquet").items()}
    expected = {}
    for row in common.green_layer(spark, sf001).select("green_id", "geometry").collect():
        rings = [np.array([(p["x"], p["y"]) for p in ring], dtype=float) for part in row["geometry"] for ring in part]
        edges = np.vstack([np.hstack([r[:-1], r[1:]]) for r in rings if len(r) > 1])
        for zone, e in zones_edges.items():
            area = _slab_intersection_area(edges, e)
            if area > 0:
                expected[(row["green_id"], zone)] = area
    got = {(r["green_id"], r["arrondissement_code"]): r["area_m2"] for r in layers.clip_polygons(spark, sf001).collect()}
    assert len(expected) > 0
    # A share of under a square millimetre is rounding on a shared border, not area.
    assert {k for k, v in got.items() if v > 1e-6} == {k for k, v in expected.items() if v > 1e-6}
    # The slab sides, once their ends sit on chords, are off the meridians by a little: against exact
    # vertex-projected areas this brute force stays within about 2e-7 relative.
    for k in set(got) | set(expected):
        assert got.get(k, 0.0) == pytest.approx(expected.get(k, 0.0), rel=1e-6, abs=1e-6), k
    per_zone = {}
    for (_, zone), v in expected.items():
        per_zone[zone] = per_zone.get(zone, 0.0) + v
    totals = {r["arrondissement_code"]: r["x4_green_area_m2"] for r in layers.zone_polygon_area(spark, sf001).collect()}
    assert totals == pytest.approx(per_zone, rel=1e-6)


def test_partly_retraced_stretch_counts_once(spark):
    layer = zone_layer(spark)
    y, x = Y0 + W / 2, X0 + W / 4
    # Out by W / 2, half of the way back, and a bit further out again.
    lines = _line_rows(spark, [("r", [[x, y], [x + W / 2, y], [x + W / 4, y], [x + W / 2 + W / 8, y]])])
    got = spatial.clip_lines(lines, layer, "line", ["id"]).collect()
    assert [(r["id"], r["region"]) for r in got] == [("r", "A")]
    assert math.isclose(got[0]["length_km"], _km(spark, (x, y), (x + W / 2 + W / 8, y)), rel_tol=1e-6)


def test_far_regions_are_never_looked_at(spark):
    far = 5.0
    zs = polygons(spark, [("near", rect(X0, Y0, X0 + W, Y0 + W)), ("far", rect(X0 + far, Y0, X0 + far + W, Y0 + W))])
    layer = spatial.RegionLayer(spatial.polygon_edges(zs, "k", "geometry"))
    pts = spark.createDataFrame([(X0 + W / 2, Y0 + W / 2)], "x double, y double")
    edges = layer.attach(pts, F.col("x"), F.col("y")).first()["edges"]
    assert edges and {e["k"] for e in edges} == {"near"}
    park = polygons(spark, [("p", rect(X0 - W / 4, Y0 + W / 4, X0 + W / 4, Y0 + W / 2))], key="pid")
    pairs = spatial.polygon_region_edges(park.withColumnRenamed("geometry", "g"), layer).collect()
    assert [(r["pid"], r["re"]["k"], r["re"]["ax"], r["re"]["bx"]) for r in pairs] == [("p", "near", X0, X0)]


def test_polygon_and_segment_wider_than_the_widest_cells(spark):
    size = 0.0005
    zs = polygons(spark, [("A", rect(X0, Y0, X0 + W, Y0 + W)), ("B", rect(X0 + W, Y0, X0 + 2 * W, Y0 + W))])
    layer = spatial.RegionLayer(spatial.polygon_edges(zs, "k", "geometry"), cell_size=size)
    assert W > size * spatial.GROWTH ** (spatial.LEVELS - 1)
    big = polygons(spark, [("p", rect(X0 - W / 4, Y0 - W / 4, X0 + 3 * W, Y0 + W / 2))], key="pid")
    got = {r["region"]: r["area_m2"] for r in spatial.clip_polygon_areas(big, "pid", "geometry", layer).collect()}
    assert got.keys() == {"A", "B"}
    # The long edge gets more corners, and a parallel is slightly curved in the projection.
    assert math.isclose(got["A"], l93_area(spark, rect(X0, Y0, X0 + W, Y0 + W / 2)), rel_tol=1e-4)
    line = _line_rows(spark, [("l", [[X0 - W, Y0 + W / 2], [X0 + 3 * W, Y0 + W / 2]])])
    km = {r["region"]: r["length_km"] for r in spatial.clip_lines(line, layer, "line", ["id"]).collect()}
    assert math.isclose(km["B"], _km(spark, (X0 + W, Y0 + W / 2), (X0 + 2 * W, Y0 + W / 2)), rel_tol=1e-6)


def test_long_line_is_searched_in_short_runs(spark):
    # A street of 900 unit steps, then back along it in strides of 3: every stretch counts once.
    there, back = [(float(i), 0.0) for i in range(901)], [(float(i), 0.0) for i in range(897, -1, -3)]
    rows = spark.createDataFrame([(1, there + back)], "id int, line array<struct<x: double, y: double>>")
    segments = line_segments(rows, "line", ["id"], dedup_retrace=True).collect()
    assert sorted((s.ax, s.bx) for s in segments) == [(float(i), float(i + 1)) for i in range(900)]
    runs = rows.select(F.array_sort(F.array_distinct("line")).alias("points")).select(_runs("points").alias("runs")).first().runs
    assert [p for r in runs for p in r.points] == [Row(x=x, y=y) for x, y in there]
    assert max(len(r.points) for r in runs) <= 31 and len(runs) <= 31
    assert all((r.first, r.last) == (r.points[0], r.points[-1]) for r in runs)
