"""Spark session setup and shared storage for intermediate job results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from signalyard.storage.files import Folder

T = TypeVar("T")

# Required for correctness: timestamps without a time zone are UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory use, so values already set on the session take precedence.
PREFERRED_CONF = {
    # Split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE thresholds use compressed sizes, and telemetry compresses very well, especially duplicate rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The JVM does not JIT-compile methods above this size, and parsing dozens of JSON fields in one stage exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single log can exceed 1 MB, and each column in a reader batch must stay under 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # The default, INT96, has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing one load's date partitions on the driver is faster than starting a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# These must be set before the session starts.
STARTUP_CONF = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # LZ4 compresses duplicate rows so well that AQE underestimates partition sizes; Snappy compresses them much less.
    "spark.io.compression.codec": "snappy",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

_SOURCE_ARCHIVE = "signalyard-sources.zip"
_SHIP_LOCK = threading.Lock()
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs; ``conf`` overrides the tuning defaults.

    If ``master`` is omitted, it is taken from spark-submit.
    """
    builder = SparkSession.builder.appName("signalyard").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session, along with any preferred settings not already set."""
    for key, value in (get_missing_conf(spark, PREFERRED_CONF) | REQUIRED_CONF).items():
        spark.conf.set(key, value)
    return spark


def get_missing_conf(spark: SparkSession, conf: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``conf`` that are not explicitly set on the session."""
    return {
        key: value for key, value in conf.items() if spark.conf.get(key, None) is None
    }


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="signalyard-")
        )
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library once per Spark context, since executors that run its code may not have it installed."""
    with _SHIP_LOCK:
        if not any(
            name.endswith(_SOURCE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, new_work_folder(spark))
            folder.write_bytes(_SOURCE_ARCHIVE, _zip_sources())
            spark.sparkContext.addPyFile(folder.url(_SOURCE_ARCHIVE))


def _zip_sources() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so it survives executor loss. Partitioning and order are preserved."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def as_work_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder.

    Use this instead of ``truncate_lineage`` in loops. A checkpoint keeps the optimizer's size estimate, which every
    join multiplies, so after about a dozen iterations computing the estimate takes longer than running the query.
    A Parquet table reports its actual size.
    """
    return _write_work_table(df, partition_by, _CLEANUP_STACK.get())


def _write_work_table(
    df: DataFrame, partition_by: Sequence[str], cleanup_stack: ExitStack | None
) -> DataFrame:
    spark = df.sparkSession
    url = (
        cleanup_stack.enter_context(Folder(spark, get_shared_folder(spark)).scratch())
        if cleanup_stack
        else new_work_folder(spark)
    )
    df.write.partitionBy(*partition_by).parquet(url)
    return spark.read.schema(df.schema).parquet(url)


@contextmanager
def temporary_work() -> Iterator[None]:
    """On exit, delete the work tables this thread created inside the context. They must not be read afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def leaves_one_table(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result as a work table and delete its intermediate work tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_cleanup_stack = _CLEANUP_STACK.get()
        with temporary_work():
            return _write_work_table(compute(*args, **kwargs), (), outer_cleanup_stack)

    return wrapper


class WorkTableCache:
    """Thread-safe cache of work tables keyed by logical plan, so equivalent DataFrames are computed only once."""

    def __init__(self):
        self._turn = threading.RLock()
        self._tables: list[tuple[DataFrame, DataFrame]] = []

    def once(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Return the work table for ``df``, materializing it on a cache miss."""
        with self._turn:
            if self.if_done(df) is df:
                self._tables.append((df, as_work_table(df, *partition_by)))
            return self.if_done(df)

    def if_done(self, df: DataFrame) -> DataFrame:
        """Return the cached work table for ``df``, or ``df`` itself on a cache miss."""
        with self._turn:
            return next(
                (
                    table
                    for source_df, table in self._tables
                    if source_df.sameSemantics(df)
                ),
                df,
            )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], threads: int
) -> list[Future[T]]:
    """Run independent Spark actions concurrently and wait for all of them to finish, even if some fail."""
    with ThreadPoolExecutor(threads) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def gather_results(
    spark: SparkSession, actions: Sequence[Callable[[], T]], threads: int | None = None
) -> list[T]:
    """Run actions with ``run_concurrently`` and return their results. Errors are raised only after all have finished."""
    return [
        future.result()
        for future in run_concurrently(spark, actions, threads or len(actions))
    ]
