"""Session-level helpers: shared scratch directories, checkpointing, caching and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.sources import files

# Optional settings that reduce planning time: the jobs build wide expressions and run the same plans repeatedly.
RECOMMENDED_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Feature vectors and edges repeat short patterns, which zstd compresses much better than the default Parquet codec.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

MAX_CONCURRENT_JOBS = 8
_MIN_SPLIT_BYTES = 4 * 2**20

_cache_ref_counts: Counter[int] = Counter()
_cache_lock = threading.Lock()

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_shuffle_cleanup_stacks: WeakKeyDictionary[SparkSession, list[ExitStack]] = (
    WeakKeyDictionary()
)
_shuffle_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    It may be unset only in local mode, which falls back to a temporary directory deleted on application exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = files.make_scratch_folder(spark, tempfile.gettempdir(), "local")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory in shared storage that lasts until the application exits."""
    return files.make_scratch_folder(spark, get_shared_dir(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Like `checkpoint`, but write Parquet so downstream plans get accurate size statistics and column pruning."""
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    return write_and_read(rows, path, options=options)


@contextmanager
def temporarily_materialized(
    rows: DataFrame, options: Mapping[str, Any] | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit so loops do not accumulate files."""
    with files.temporary_dir(
        rows.sparkSession, get_shared_dir(rows.sparkSession), "table"
    ) as temp_dir:
        yield write_and_read(rows, f"{temp_dir}/rows", options=options)


def write_and_read(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write `rows` to a new Parquet table with the given writer `options` and read it back."""
    rows.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context; lost partitions are recomputed.

    Spark shares one cache entry between equivalent plans, so the entry is reference-counted across concurrent jobs
    and unpersisted when the last one exits.
    """
    plan_hash = rows.semanticHash()
    with _cache_lock:
        _cache_ref_counts[plan_hash] += 1
        rows.persist()
    try:
        yield rows
    finally:
        with _cache_lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Other threads see the overrides, so keep the context short-lived."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the context, delete shuffle files as soon as a job finishes instead of waiting for garbage collection.

    Contexts may overlap across threads; the last one to exit restores the original session setting.
    """
    with _shuffle_cleanup_lock:
        _shuffle_cleanup_stacks.setdefault(spark, []).append(stack := ExitStack())
        stack.enter_context(session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS))
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_stacks[spark].pop().close()


def estimate_scan_parallelism(rows: DataFrame) -> int:
    """Estimate how many cores a scan of the input files of `rows` can use. Return 0 if there are no files."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = rows.inputFiles()
    num_splits = len(paths)
    # Each size lookup is a file system request, so stop once there are enough splits for all cores.
    while paths and num_splits < num_cores:
        num_splits += max(files.size(spark, paths.pop()) - 1, 0) // _MIN_SPLIT_BYTES
    return min(num_splits, num_cores)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition by the first column if scanning the input files would leave at least half of the cores idle."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, rows.columns[0])
        if 0 < estimate_scan_parallelism(rows) <= num_cores / 2
        else rows
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or statistics via Arrow, so reading it starts no Python workers."""
    arrow_schema = ddl_to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@contextmanager
def background_job_queue(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Any]], None]]:
    """Yield a function that waits for the previous job to succeed, then submits the next to a background thread.

    The context waits for the last job on exit, and job exceptions propagate to the caller.
    """
    futures = []

    def submit_job(job: Callable[[], Any]) -> None:
        if futures:
            futures.pop().result()
        futures.append(pool.submit(inheritable_thread_target(spark)(job)))

    with ThreadPoolExecutor(1) as pool:
        yield submit_job
    if futures:
        futures.pop().result()
