"""Named sources: each name resolves to a path, a format, a schema and reader options.

A data folder holds one Parquet table per source (``<folder>/<name>.parquet``). Entries in the raw
formats the sources are published in can be registered instead, with their own options:
delimited text (``csv``), JSON lines (``json``), zipped delimited text (``zip_csv``, option
``member``), GeoJSON (``geojson``, option ``lines`` for one feature per line) and fetched map
responses (``map_response``). Every read goes through ``read_source`` so that schemas are explicit
and codes stay text.

A folder that holds raw files says so in a ``catalog.json``: a list of objects with ``name``, ``path``,
``format`` and ``options``. Sources that it does not name keep their Parquet table. One path may cover
many files, and a name may be listed several times. What a file does not hold itself (the area, query
and time of a fetch, the school file) is read from folders named ``label=value`` above it, or, for map
responses, given as an option.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonegap.sources.files import read_geojson, read_map_response, read_zipped_csv
from zonegap.sources.schemas import RAW_SCHEMAS

# Reader options for delimited text: the separator is ';', quotes are doubled inside quoted fields
# (GeoJSON columns hold quotes), a quoted field may hold line breaks, and these tokens mean "missing".
# Files without such line breaks can set multiLine to false, and are then read in parts.
CSV_OPTIONS = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE", "multiLine": "true",
}
CATALOG_FILE = "catalog.json"


@dataclass(frozen=True)
class Source:
    name: str
    relpath: str
    fmt: str
    schema: T.StructType | None
    options: dict = field(default_factory=dict)


def default_catalog() -> dict[str, Source]:
    return {name: Source(name, f"{name}.parquet", "parquet", schema) for name, schema in RAW_SCHEMAS.items()}


#: A catalog: each name with its files, which are one set or several.
Catalog = dict[str, Source | list[Source]]


def folder_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """The sources of a data folder: its own catalog file where it has one, else its Parquet tables."""
    catalog: Catalog = dict(default_catalog())
    try:
        text = spark.read.text(f"{data_dir}/{CATALOG_FILE}", wholetext=True).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return catalog
    listed: dict[str, list[Source]] = {}
    for entry in json.loads(text):
        name = entry["name"]
        listed.setdefault(name, []).append(Source(name, entry["path"], entry["format"], RAW_SCHEMAS.get(name), entry.get("options", {})))
    return catalog | listed


def resolve(spark: SparkSession, name: str, data_dir: str, catalog: Catalog | None = None) -> list[Source]:
    """The sets of files that make up a source; an unknown name raises."""
    catalog = catalog if catalog is not None else folder_catalog(spark, data_dir)
    if name not in catalog:
        raise KeyError(f"unknown source {name!r}")
    found = catalog[name]
    return found if isinstance(found, list) else [found]


def source_path(src: Source, data_dir: str) -> str:
    return os.path.join(data_dir, src.relpath)


def read_source(spark: SparkSession, name: str, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """All rows of a named source with its explicit schema; unknown names and formats and missing files raise."""
    parts = [read_files(spark, src, data_dir) for src in resolve(spark, name, data_dir, catalog)]
    return reduce(DataFrame.unionByName, parts)


def read_files(spark: SparkSession, src: Source, data_dir: str) -> DataFrame:
    """One set of files of a source."""
    path, options = source_path(src, data_dir), dict(src.options)
    if src.fmt in ("parquet", "csv", "json"):
        options = CSV_OPTIONS | options if src.fmt == "csv" else options
        reader = spark.read.options(**options)
        if src.schema is None:
            return reader.format(src.fmt).load(path)
        # Labels in folder names come last; the schema's own order is restored.
        return reader.schema(src.schema).format(src.fmt).load(path).select(*src.schema.names)
    if src.fmt == "zip_csv":
        return read_zipped_csv(spark, path, src.schema, member=options.get("member"), sep=options.get("sep", ";"))
    if src.fmt == "geojson":
        return read_geojson(spark, path, src.schema, geometry=options.get("geometry", "geometry"),
                            one_feature_per_line=options.get("lines", "false") == "true")
    if src.fmt == "map_response":
        return read_map_response(spark, path, src.schema, options)
    raise ValueError(f"unknown format {src.fmt!r} for source {src.name!r}")


def catalog_scan(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """Resolve and read every catalog source; one row per set of files with its path, format and row count."""
    cat = catalog if catalog is not None else folder_catalog(spark, data_dir)
    frames = []
    for name, src in [(name, src) for name in sorted(cat) for src in resolve(spark, name, data_dir, cat)]:
        df = read_files(spark, src, data_dir)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("name"),
                F.lit(source_path(src, data_dir)).alias("path"),
                F.lit(src.fmt).alias("format"),
                F.lit(len(src.schema) if src.schema is not None else None).cast("int").alias("n_columns"),
                "n_rows",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
