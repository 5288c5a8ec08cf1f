"""Spark session configuration and the shared directory for checkpoints and default outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

ROWS_PER_TASK = "spark.mostrador.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_MAX_CONCURRENT_STEPS = 6
_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job can generate more classes than the default codegen cache holds, and iterations and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds several JVM calls to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for these jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("mostrador").config(
        map={**_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits independent steps to a thread pool. Wait for all of them on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        yield lambda func, *args: pool.submit(
            inheritable_thread_target(spark)(func), *args
        )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that an order-dependent step assigns to a single task."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="mostrador-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory for intermediate tables under the shared directory. It is deleted on application exit."""
    scratch_dir = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and observe a count or sum in the same job. Task retries may inflate the metric."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, metric.alias("total"))),
        observation.get["total"] or 0,
    )
