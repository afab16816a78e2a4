"""Spark session configuration, shared scratch storage, and caching and concurrency helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Required for correct results or for handling skewed join keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance tuning only. Applied by `start_session`, never by a query or job.
TUNED_SETTINGS = {
    # This is also the minimum split size, and 4 MB of Parquet can hold 100 MB of JSON to parse.
    "spark.sql.files.openCostInBytes": "256k",
    # Spark's INT96 timestamps have no statistics, so filters on them cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Spark estimates table size from file size, but repetitive JSON is about 25 times smaller on
    # disk than in memory. Auto-broadcast based on AQE runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# Static settings that cannot be changed once Spark is running.
STARTUP_SETTINGS = {
    # A build generates more than the 100 classes cached by default, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Values from `settings` or `spark-submit` override tuned defaults."""
    builder = SparkSession.builder.appName("pricetrail")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in TUNED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


def configure(spark: SparkSession) -> SparkSession:
    """Apply only the required settings to a running session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    It is located under `spark.checkpoint.dir`. Only a local session may leave that unset, in which
    case a temporary directory is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="pricetrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table in shared storage and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. It is deleted when the
    application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path, compression="zstd")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function that builds column expressions, per SparkContext.

    Each column operation takes several JVM calls, and staging has hundreds of operations.
    """
    cached_build = lru_cache(maxsize=256)(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
