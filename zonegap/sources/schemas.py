"""Explicit schemas of the raw inputs. Codes are always text; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L, _TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()
_LATLON = T.StructType([T.StructField("lat", _D), T.StructField("lon", _D)])
_TAGS = T.MapType(_S, _S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


OSM_NODES = _schema(
    ("area_name", _S), ("query_name", _S), ("fetched_at", _TS), ("elem_pos", _I), ("osm_type", _S),
    ("osm_id", _L), ("lat", _D), ("lon", _D), ("center", _LATLON), ("tags", _TAGS), ("version", _I),
    ("edited_at", _TS),
)

OSM_WAYS = _schema(
    ("area_name", _S), ("query_name", _S), ("fetched_at", _TS), ("elem_pos", _I), ("osm_type", _S),
    ("osm_id", _L), ("geometry", T.ArrayType(_LATLON)), ("tags", _TAGS), ("version", _I), ("edited_at", _TS),
)

IRIS_TRACTS = _schema(
    ("code_iris", _S), ("code_insee", _S), ("nom_commune", _S), ("nom_iris", _S), ("type_iris", _S),
    ("geometry", _S),
)

CENSUS_POPULATION = _schema(
    ("IRIS", _S), ("COM", _S), ("TYP_IRIS", _S), ("LAB_IRIS", _S), ("P22_POP", _D), ("P22_POP0014", _D),
    ("P22_POP1529", _D), ("P22_POP65P", _D), ("P22_POPF", _D), ("P22_PMEN", _D),
)

GREEN_SPACES = _schema(
    ("green_id", _L), ("nom_ev", _S), ("categorie", _S), ("type_ev", _S), ("adresse_codepostal", _S), ("geom", _S),
)

TERRACE_PERMITS = _schema(
    ("permit_id", _L), ("nom_enseigne", _S), ("adresse", _S), ("arrondissement", _S), ("typologie", _S),
    ("longueur", _S), ("largeur", _S),
)

SCHOOL_ROLLS = _schema(
    ("source_file", _S), ("uai", _S), ("patronyme", _S), ("secteur", _S), ("annee_scol", _S), ("arr_insee", _S),
    ("effectif", _I),
)

#: Street bins as the cities count them; not a source of the master table.
BIN_INVENTORY = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("code_insee", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("bins", T.IntegerType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "osm_nodes": OSM_NODES,
    "osm_ways": OSM_WAYS,
    "iris_tracts": IRIS_TRACTS,
    "census_population": CENSUS_POPULATION,
    "green_spaces": GREEN_SPACES,
    "terrace_permits": TERRACE_PERMITS,
    "school_rolls": SCHOOL_ROLLS,
}

POPULATION_MEASURES = ["P22_POP", "P22_POP0014", "P22_POP1529", "P22_POP65P", "P22_POPF", "P22_PMEN"]

# The seven model features and the target of the per-zone master table, in model order.
TARGET = "y_bin_count"
FEATURES = [
    "x1_population",
    "x2_commerce_restaurant_count",
    "x3_transport_station_count",
    "x4_green_area_m2",
    "x5_road_length_km",
    "x6_terrasse_surface_m2",
    "x7_school_count",
]
COUNT_COLUMNS = [TARGET, "x2_commerce_restaurant_count", "x3_transport_station_count", "x7_school_count"]
ZONE_KEY = "arrondissement_code"
ZONE_NAME = "arrondissement_name"
MASTER_SCHEMA = T.StructType(
    [T.StructField(ZONE_KEY, _S), T.StructField(ZONE_NAME, _S)]
    + [T.StructField(c, _L if c in COUNT_COLUMNS else _D) for c in [TARGET] + FEATURES]
)
