"""Spark session setup, configuration and the shared directory for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints, which accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tripline").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in job_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it as the checkpoint directory if none is set.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory, because all of its tasks share the same filesystem.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tripline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory. It is not cleaned up, as lazy DataFrames still read it."""
    return f"{ensure_shared_dir(spark)}/tripline-{uuid.uuid4().hex}"


def job_settings(spark: SparkSession) -> dict[str, str]:
    """Return default settings for this library's jobs at any scale. They affect performance, not results."""
    return {
        # The JVM does not JIT-compile larger methods, so avoid whole-stage codegen above this size.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # List a table's partitions with one task per core rather than one task per partition.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block. Each thread needs its own ``newSession()``."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
