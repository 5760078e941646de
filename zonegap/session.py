"""Spark session settings and shared folders for the jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_CONF = "spark.zonegap.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "zonegap") -> SparkSession:
    """A session with adaptive execution on, UTC time and the UI off (used by tests and local runs)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few computed rows as a DataFrame. They are sent as Arrow data, as rows in a list would start Python workers."""
    fields = StructType.fromDDL(schema)
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names=fields.names), fields)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``; set one only where it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        # A single-machine session (tests, local runs) may keep its checkpoints in a private folder.
        configured = tempfile.mkdtemp(prefix="zonegap-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.zonegap.outputDir`` when set, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/zonegap-output"


def data_output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the results of jobs on one data folder; other data folders' results lie elsewhere."""
    return f"{output_root(spark)}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's private intermediate tables."""
    return f"{output_root(spark)}/_runs/{name}-{uuid.uuid4().hex[:12]}"

