"""Helpers for Spark session setup, checkpointing and running actions concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundloom.sources import files

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_folder_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``.

    Checkpoints are written to a new subdirectory of the shared checkpoint directory, and that
    subdirectory is deleted on exit. Local sessions default to one shuffle partition per core.
    """
    config = {**SESSION_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("fundloom").config(map=config).getOrCreate()
    sc = spark.sparkContext
    if _is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        spark.conf.set(PARTITIONS_SETTING, sc.defaultParallelism)
    checkpoint_dir = new_scratch_path(spark, "checkpoints")
    sc.setCheckpointDir(checkpoint_dir)
    files.delete_on_exit(spark, checkpoint_dir)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder until it exits. On a
    cluster that would be a different folder on every machine and would be lost with its executor.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not _is_local(spark):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fundloom-")
            files.delete_on_exit(spark, checkpoint_dir)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory for output with no explicit location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame, **options: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so large datasets benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "working")
    rows.write.options(**options).parquet(path)
    files.delete_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet for one ``with`` block, so micro-batch files do not accumulate."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "batch")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(files.escape_glob(path))
    finally:
        files.delete_temp_folder(spark, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the ``with`` block completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs use task slots that a large job leaves idle. If an action fails, its
    exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
