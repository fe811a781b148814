"""Spark session setup, configuration, and shared storage for intermediate results."""

import atexit
import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cache
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plinth import storage
from plinth.functions.values import estimate_row_bytes

# Configurable thresholds for splitting work further, with their defaults.
LIMITS = {
    "spark.plinth.maxGroupRows": 100_000,
    "spark.plinth.maxTaskRows": 250_000,
    "spark.plinth.maxBroadcastBytes": 128 << 20,
    "spark.plinth.maxInlineFileBytes": 16 << 20,
}

# Settings that must be applied before a session starts. The two malloc thresholds prevent the memory
# of short-lived NumPy arrays from being released to the OS after every batch.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}
# Defaults that ``prepare_session`` applies to unset keys. Geometry is CPU-intensive per byte, so
# small partitions justify their own task, and a skewed join key justifies an extra shuffle. Files and
# tiles expand significantly when decoded, so they are sent to Python in small Arrow batches.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.files.openCostInBytes": "512k",
}

_prepared_contexts = WeakSet()
_prepared_sessions = WeakSet()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and make this package importable on its executors."""
    builder = SparkSession.builder.appName("plinth").config(
        map={**STARTUP_SETTINGS, **(overrides or {})}
    )
    return prepare_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply missing defaults to an existing session and ship this package to its executors. Idempotent."""
    if spark not in _prepared_sessions:
        discovery_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_count(spark)
            )
        }
        for key, value in (RUNTIME_SETTINGS | discovery_settings).items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _prepared_sessions.add(spark)
    if spark.sparkContext not in _prepared_contexts:
        _ship_package(spark, new_temp_folder(spark, "code"))
        _prepared_contexts.add(spark.sparkContext)
    return spark


def _ship_package(spark: SparkSession, folder: str) -> None:
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{folder}/plinth-{uuid.uuid4().hex}.zip"
    storage.write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def limit(spark: SparkSession, name: str) -> int:
    key = f"spark.plinth.{name}"
    return int(spark.conf.get(key, str(LIMITS[key])))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="plinth-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return storage.normalized(folder)


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder, cleaned up at process exit."""
    return f"{_create_scratch_folder(get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


@cache
def _create_scratch_folder(parent: str) -> str:
    """Create a scratch folder for this process and register it for removal at exit."""
    cleanup_stack = ExitStack()
    atexit.register(cleanup_stack.close)
    return cleanup_stack.enter_context(storage.temporary_folder(parent))


def database_folder(spark: SparkSession) -> str:
    """Return a unique path for extracted files and SQLite databases, which require a mounted filesystem.

    If the shared folder is on HDFS or an object store, set ``spark.plinth.mountedDir`` to a
    folder mounted on all executors.
    """
    mounted_dir = spark.conf.get("spark.plinth.mountedDir", None)
    if mounted_dir is None:
        return new_temp_folder(spark, "databases")
    return f"{_create_scratch_folder(storage.normalized(Path(storage.local_path(mounted_dir)).as_uri()))}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the normalized ``output`` path, defaulting to a new path in the shared folder."""
    default = f"{get_shared_folder(spark)}/plinth-{spark.sparkContext.applicationId}/output-{uuid.uuid4().hex[:12]}"
    return storage.normalized(output or default)


def stored(rows: DataFrame, columnar: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared folder so that the result survives executor loss.

    The default is a checkpoint, which preserves partitioning. ``columnar`` uses Parquet instead: it is more
    expensive to write, but gives Spark accurate size statistics, splittable files and column pruning.
    """
    spark = prepare_session(rows.sparkSession)
    if not columnar:
        return rows.checkpoint()
    folder = new_temp_folder(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stored_with(
    rows: DataFrame, columnar: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` with ``stored`` and collect global aggregates in the same pass."""
    observation = Observation()
    materialized = stored(
        rows.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        ),
        columnar,
    )
    return materialized, observation.get


def broadcast_if_small(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the limit, else a sort-merge join, ignoring Spark's estimate."""
    return rows.hint(
        "broadcast"
        if (size_bytes or 0) <= limit(rows.sparkSession, "maxBroadcastBytes")
        else "merge"
    )


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the measured size is within the limit."""
    materialized, metrics = stored_with(
        rows, size_bytes=F.sum(estimate_row_bytes(rows.schema))
    )
    return broadcast_if_small(materialized, metrics["size_bytes"])


def task_count(spark: SparkSession, uneven: bool = False, n_rows: float = 0) -> int:
    """Return the task count for work whose cost Spark cannot infer from its size; several per core if ``uneven``.

    If ``n_rows`` is given, the count scales with it so that the number of rows per task stays bounded.
    """
    tasks_for_cores = spark.sparkContext.defaultParallelism * (3 if uneven else 1)
    tasks_for_rows = math.ceil(n_rows / limit(spark, "maxTaskRows"))
    return max(
        tasks_for_cores,
        tasks_for_rows,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def scoped_shuffle_partitions(
    spark: SparkSession, n_rows: float
) -> AbstractContextManager[None]:
    """Size shuffle partitions for ``n_rows`` in joins and aggregations that execute within the returned context.

    Unlike ``repartition``, this still lets Spark split skewed join partitions. It changes session-wide
    settings, so do not use it in steps that run concurrently.
    """
    n_tasks = task_count(spark, n_rows=n_rows)
    overrides = {
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, overrides if n_tasks > task_count(spark) else {})


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to produce one split per core. Larger inputs are returned unchanged."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if 0 < len(files) < cores and sum(
        _input_bytes(spark, file) for file in files
    ) < cores * (32 << 20):
        return rows.repartition(cores)
    return rows


def _input_bytes(spark: SparkSession, uri: str) -> int:
    """Return the file size via the Hadoop FileSystem API, since Arrow may not support the input's filesystem."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )
