import json
import os
import tempfile
import zipfile

import pytest

from zonegap.operators import landing
from zonegap.sources.catalog import Source, read_source
from zonegap.sources.schemas import CENSUS_POPULATION, IRIS_TRACTS, OSM_NODES


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="zonegap-sources-")


def test_zipped_csv_falls_back_to_first_csv_member(spark, folder):
    # Made-up census rows; the archive has no member of the requested name.
    text = "IRIS;COM;TYP_IRIS;LAB_IRIS;P22_POP;EXTRA\n751010101;75101;H;1;1.5;x\n751010102;75101;H;1;;y\n"
    with zipfile.ZipFile(os.path.join(folder, "pop.zip"), "w") as z:
        z.writestr("notes.txt", "not a table")
        z.writestr("DATA/base.CSV", "﻿" + text)
    cat = {"census_population": Source("census_population", "pop.zip", "zip_csv", CENSUS_POPULATION,
                                       {"member": "missing.csv"})}
    rows = read_source(spark, "census_population", folder, cat).orderBy("IRIS").collect()
    assert [(r["IRIS"], r["COM"], r["P22_POP"], r["P22_PMEN"]) for r in rows] == [
        ("751010101", "75101", 1.5, None), ("751010102", "75101", None, None)]


def test_zipped_csv_without_csv_member_raises(spark, folder):
    with zipfile.ZipFile(os.path.join(folder, "pop.zip"), "w") as z:
        z.writestr("readme.txt", "nothing")
    cat = {"census_population": Source("census_population", "pop.zip", "zip_csv", CENSUS_POPULATION)}
    with pytest.raises(Exception, match="no .csv member"):
        read_source(spark, "census_population", folder, cat).collect()


@pytest.mark.parametrize("lines", [False, True])
def test_geojson_features(spark, folder, lines):
    geom = {"type": "Polygon", "coordinates": [[[2.3, 48.8], [2.4, 48.8], [2.4, 48.9], [2.3, 48.8]]]}
    feats = [{"type": "Feature", "properties": {"code_iris": "751010101", "code_insee": "75101", "nom_commune": "A",
                                                "nom_iris": "x", "type_iris": "H"}, "geometry": geom},
             {"type": "Feature", "properties": {"code_iris": "751010102", "code_insee": "75101"}, "geometry": None}]
    with open(os.path.join(folder, "tracts.geojson"), "w") as fh:
        if lines:
            fh.write("\n".join(json.dumps(f) for f in feats) + "\n")
        else:
            json.dump({"type": "FeatureCollection", "features": feats}, fh)
    cat = {"iris_tracts": Source("iris_tracts", "tracts.geojson", "geojson", IRIS_TRACTS,
                                 {"lines": "true" if lines else "false"})}
    rows = read_source(spark, "iris_tracts", folder, cat).orderBy("code_iris").collect()
    assert [r["code_iris"] for r in rows] == ["751010101", "751010102"]
    assert json.loads(rows[0]["geometry"]) == geom
    assert rows[1]["geometry"] is None and rows[1]["nom_commune"] is None


def test_map_response_lands_like_the_table(spark, folder):
    # Made-up response: a repeated node, a way with only a centre, and a node lacking coordinates.
    doc = {"elements": [
        {"type": "node", "id": 1, "lat": 48.85, "lon": 2.35, "tags": {"amenity": "waste_basket"}, "version": 2},
        {"type": "way", "id": 7, "center": {"lat": 48.86, "lon": 2.36}, "tags": {"amenity": "waste_basket"}},
        {"type": "node", "id": 1, "lat": 0.0, "lon": 0.0, "tags": {"amenity": "bench"}},
        {"type": "node", "id": 3, "tags": {"amenity": "waste_basket"}},
    ]}
    with open(os.path.join(folder, "baskets.json"), "w") as fh:
        json.dump(doc, fh)
    cat = {"osm_nodes": Source("osm_nodes", "baskets.json", "map_response", OSM_NODES,
                               {"area_name": "Paris", "query_name": "waste_basket"})}
    raw = read_source(spark, "osm_nodes", folder, cat)
    assert raw.count() == 4 and raw.columns == [f.name for f in OSM_NODES.fields]
    got = {(r["osm_type"], r["osm_id"]): (r["amenity"], r["lat"], r["lon"])
           for r in landing.land_map_points(raw).collect()}
    assert got == {("node", 1): ("waste_basket", 48.85, 2.35), ("way", 7): ("waste_basket", 48.86, 2.36)}


def test_long_series_keeps_its_order(spark, tmp_path):
    # Elements made up for the test: two documents far into a series of small ones.
    for number, ids in ((2_999, [7, 5]), (400_000, [6])):
        document = tmp_path / "nodes" / "fetched_at=2026-03-01" / f"number={number}" / "response.json"
        document.parent.mkdir(parents=True)
        document.write_text(json.dumps({"elements": [{"type": "node", "id": i} for i in ids]}))
    options = {"area_name": "Paris", "query_name": "commerce", "document_elements": "5000"}
    cat = {"osm_nodes": Source("osm_nodes", "nodes", "map_response", OSM_NODES, options)}
    rows = read_source(spark, "osm_nodes", str(tmp_path), cat).orderBy("elem_pos").collect()
    assert [(r.elem_pos, r.osm_id) for r in rows] == [(14_995_000, 7), (14_995_001, 5), (2_000_000_000, 6)]
