"""Readers for the raw file formats the sources arrive in, each producing a DataFrame with an explicit schema.

* Zipped delimited text: a ``binaryFile`` scan lists the archives and ``mapInPandas`` opens each
  one in its own task and streams its rows out in chunks, so no archive passes through the driver
  and many archives are read in parallel. An archive is not splittable, so one archive is one task.
* GeoJSON: a FeatureCollection file (one JSON document, one task per file) or one Feature per
  line (splittable). One row per feature: the properties named in the schema, and the geometry
  kept as its GeoJSON text.
* Fetched map responses: JSON documents with an ``elements`` array, one row per element in the
  shape of the landed map tables, with its position in the response as ``elem_pos``.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_ROWS = 50_000


def pick_member(names: list[str], member: str | None) -> str:
    """The named member when present, else the first ``.csv`` member (case-insensitive); none raises."""
    if member and member in names:
        return member
    csvs = [n for n in names if n.lower().endswith(".csv") and not n.endswith("/")]
    if not csvs:
        raise ValueError(f"no .csv member in archive (members: {names[:10]})")
    return csvs[0]


def _archive_rows(member: str | None, sep: str, schema: T.StructType):
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    chosen = pick_member(archive.namelist(), member)
                    with archive.open(chosen) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8-sig", newline="")
                        reader = pd.read_csv(text, sep=sep, dtype=str, keep_default_na=False,
                                             na_values=[""], chunksize=CHUNK_ROWS)
                        for chunk in reader:
                            out = chunk.reindex(columns=names).astype(object)
                            yield out.where(out.notna(), None)

    return run


def read_zipped_csv(spark: SparkSession, path: str, schema: T.StructType, member: str | None = None,
                    sep: str = ";") -> DataFrame:
    """Rows of the delimited member of every archive under ``path``, typed by ``schema``.

    Every field is read as text and cast to its schema type, so codes keep their leading zeros
    and unparseable numbers become NULL. Columns absent from a file are NULL.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInPandas(_archive_rows(member, sep, schema), text_schema)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_geojson(spark: SparkSession, path: str, schema: T.StructType, geometry: str = "geometry",
                 one_feature_per_line: bool = False) -> DataFrame:
    """One row per feature: the schema's property fields, and ``geometry`` as GeoJSON text.

    A string-typed field of a JSON reader keeps the raw text of an object, so the geometry is
    carried unparsed and decoded later by the geometry functions.
    """
    props = T.StructType([f for f in schema.fields if f.name != geometry])
    feature = T.StructType([T.StructField("properties", props), T.StructField("geometry", T.StringType())])
    if one_feature_per_line:
        feats = spark.read.schema(feature).json(path).select(F.struct("properties", "geometry").alias("f"))
    else:
        doc = T.StructType([T.StructField("features", T.ArrayType(feature))])
        feats = spark.read.schema(doc).option("multiLine", "true").json(path).select(F.explode("features").alias("f"))
    cols = []
    for f in schema.fields:
        src = F.col("f.geometry") if f.name == geometry else F.col(f"f.properties.{f.name}")
        cols.append(src.cast(f.dataType).alias(f.name))
    return feats.select(*cols)


_ELEMENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("center", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
    T.StructField("geometry", T.ArrayType(
        T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]))),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("version", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])


#: Labels of a fetch, which its response does not hold, and the number of a document in a series.
_LABELS = {"area_name": T.StringType(), "query_name": T.StringType(), "fetched_at": T.TimestampType(), "number": T.IntegerType()}
#: Most elements of one document of a response, unless its source says how many it may have.
DOCUMENT_ELEMENTS = 1 << 20


def read_map_response(spark: SparkSession, path: str, schema: T.StructType, labels: dict[str, str]) -> DataFrame:
    """One row per element of every fetched map response under ``path``, shaped as ``schema``.

    A fetch is known by its area_name, query_name and fetched_at. Each is taken from ``labels``, else from a
    folder named ``label=value`` above the file; without either, fetched_at is the file's modification time, so
    such files must not be copied. A response may come as a series of documents with a label ``number``.
    ``elem_pos`` follows the order of the elements through the whole series, with gaps between documents: it goes
    up by ``document_elements`` from ``labels`` for each, so long series of small documents should name that. Fields
    of ``schema`` that a response does not carry are NULL.
    """
    most = int(labels.get("document_elements", DOCUMENT_ELEMENTS))
    doc = T.StructType([T.StructField("elements", T.ArrayType(_ELEMENT)), *[T.StructField(n, t) for n, t in _LABELS.items()]])
    raw = spark.read.schema(doc).option("multiLine", "true").json(path)
    label = {n: F.lit(labels[n]).cast(t) if n in labels else F.col(n) for n, t in _LABELS.items()}
    exploded = raw.select(
        label["area_name"].alias("area_name"),
        label["query_name"].alias("query_name"),
        F.coalesce(label["fetched_at"], F.col("_metadata.file_modification_time")).alias("fetched_at"),
        (F.coalesce(label["number"], F.lit(0)).cast("long") * most).alias("before"),
        F.posexplode(
            F.when(F.size("elements") <= most, F.col("elements")).when(
                F.col("elements").isNotNull(), F.raise_error(F.lit(f"a map response has over {most} elements; split it"))
            )
        ).alias("place", "e"),
    )
    given = {
        "area_name": F.col("area_name"),
        "query_name": F.col("query_name"),
        "fetched_at": F.col("fetched_at"),
        "elem_pos": F.col("before") + F.col("place"),
        "osm_type": F.col("e.type"),
        "osm_id": F.col("e.id"),
        "lat": F.col("e.lat"),
        "lon": F.col("e.lon"),
        "center": F.col("e.center"),
        "geometry": F.col("e.geometry"),
        "tags": F.col("e.tags"),
        "version": F.col("e.version"),
        "edited_at": F.to_timestamp(F.col("e.timestamp")),
    }
    cols = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return exploded.select(*cols)
