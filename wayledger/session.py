"""Spark session setup and helpers for scratch storage, partition counts and concurrency."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

# One entry per active unsorted write. A session's last write to finish restores the setting.
_writing_sessions: list[SparkSession] = []
_writing_sessions_lock = threading.Lock()

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen should not use them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One refresh generates more classes than the default cache holds, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Record ids never expire from state, to catch late duplicates, so state must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark regenerates the plan description at every AQE step, and validation plans are large.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("wayledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="wayledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch directory so the result survives executor loss."""
    get_shared_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def settle_as_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet: more overhead than :func:`settle`, but better at scale.

    Readers get column and partition pruning, and Spark has accurate size statistics, so it
    need not shuffle a large table just to find out that the other side of a join is small.
    """
    path = f"{get_shared_scratch_dir(rows.sparkSession)}/wayledger_{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 16) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session sets its own limit.

    Otherwise Spark sorts all rows of a task by partition first, and spills those that do not fit
    in memory. A task that writes more than ``open_files`` partitions still sorts its remaining rows.
    """
    with _writing_sessions_lock:
        if (
            owns_conf := spark in _writing_sessions
            or spark.conf.get(MAX_CONCURRENT_WRITERS, None) is None
        ):
            spark.conf.set(MAX_CONCURRENT_WRITERS, open_files)
            _writing_sessions.append(spark)
    try:
        yield
    finally:
        with _writing_sessions_lock:
            if owns_conf:
                _writing_sessions.remove(spark)
                if spark not in _writing_sessions:
                    spark.conf.unset(MAX_CONCURRENT_WRITERS)


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for uncoalesced shuffles, at most one per core in local mode."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, num_cores)
        if is_local_mode(spark)
        else shuffle_partitions
    )


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` without AQE coalescing, for rows that are expensive downstream."""
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *keys)


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Call ``func`` on a few items in parallel threads, so their Spark jobs share the cluster.

    Waits for all calls, then raises the first failure or returns the results in order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
