"""Run multiple sources as one cycle, isolating failures so that one source does not stop the others.

Each table commits independently, so reruns are idempotent: they complete missing loads without appending duplicates.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.plans.loading import COUNTS, Job, Loader
from signalyard.session import WorkTableCache, run_concurrently
from signalyard.settings import Settings
from signalyard.storage.ledger import LOAD_ID, load_id
from signalyard.storage.writing import WriteReport

log = logging.getLogger(__name__)

CYCLE_STARTS = "_cycle_starts"
CYCLE_SUMMARIES = "cycle_summaries"
COMPLETED = "completed"
PARTIAL = "partial"


@dataclass(frozen=True)
class Source:
    """A group of loaders reported together. If ``label`` is set, rows are counted by its values instead of ``name``."""

    name: str
    loaders: Sequence[Loader]
    label: Callable[[], Column] | None = None

    def account_keys(self, loader: Loader) -> list[Column]:
        """Return the ``source_name`` and ``scope_id`` grouping columns for the loader's rows."""
        label = self.label() if self.label else F.lit(self.name)
        return [
            label.alias("source_name"),
            F.expr(f"coalesce({loader.scope}, '') AS scope_id"),
        ]


@dataclass
class CycleReport:
    """Write reports, skip reasons and errors for the sources in a cycle."""

    writes: dict[str, list[WriteReport]] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)
    errors: list[tuple[str, str]] = field(default_factory=list)

    def summary(self) -> dict:
        """Return the status and totals to log and persist."""
        writes = [
            write for source_writes in self.writes.values() for write in source_writes
        ]
        return {
            "status": PARTIAL if self.errors else COMPLETED,
            "total_collected": sum(write.collected for write in writes),
            "total_ingested": sum(write.written for write in writes),
            "total_failed": sum(write.failed for write in writes),
            "ingested": {
                name: sum(write.written for write in source_writes)
                for name, source_writes in self.writes.items()
            },
            "skipped": self.skipped,
            "errors": [f"{source_name}: {error}" for source_name, error in self.errors],
        }

    def add_error(self, source_name: str, error: BaseException) -> None:
        """Log and record a source failure, marking the cycle as partial."""
        log.error("could not load %s", source_name, exc_info=error)
        self.errors.append(
            (source_name, f"{type(error).__name__}: {error}".splitlines()[0])
        )

    def succeeded(self, sources: Sequence[Source]) -> list[Source]:
        """Return the subset of ``sources`` that ran without errors."""
        failed_names = {name for name, _ in self.errors}
        return [
            source
            for source in sources
            if source.name in self.writes and source.name not in failed_names
        ]


def open_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    settings: Settings,
    cycle_name: str,
) -> Job:
    """Create the job for a cycle, with a cache of intermediate results shared by its loaders.

    An interrupted or partial cycle resumes with its original ``as_of``, so completed sources do not write again with a
    new timestamp. It resumes only once; otherwise a repeatedly failing source would keep ``as_of`` from advancing for
    all the others.
    """
    job = Job.open(spark, data_dir, store_dir, settings, WorkTableCache())
    last_start, last_summary = (
        job.store.ledger.last_note(table, cycle_name)
        for table in (CYCLE_STARTS, CYCLE_SUMMARIES)
    )
    is_done = not last_start or (
        last_summary.get("status") == COMPLETED
        and last_summary["finished_at"] > last_start["finished_at"]
    )
    should_resume = not (is_done or last_start["resumes"])
    as_of = (
        datetime.fromisoformat(last_start["as_of"]) if should_resume else settings.as_of
    )
    job.store.ledger.add_note(
        CYCLE_STARTS, cycle_name, {"as_of": as_of.isoformat(), "resumes": should_resume}
    )
    return replace(job, settings=replace(settings, as_of=as_of))


def run_cycle(
    job: Job,
    cycle_name: str,
    *phases: Sequence[Source],
    report: CycleReport | None = None,
    with_counts: bool = True,
) -> CycleReport:
    """Run phases sequentially and the sources within each phase concurrently, then log and persist the summary.

    ``report`` may already contain skipped sources and errors. If ``with_counts`` is set, each load saves the counts
    required by ``get_source_counts``.
    """
    report = report or CycleReport()
    for phase in phases:
        tasks = [
            (source, loader)
            for source in phase
            if source.name not in report.skipped
            for loader in source.loaders
        ]
        actions = [
            partial(job.run, loader, source.account_keys(loader) if with_counts else ())
            for source, loader in tasks
        ]
        for (source, _), future in zip(
            tasks,
            run_concurrently(job.store.spark, actions, job.settings.parallel_writes),
        ):
            if error := future.exception():
                report.add_error(source.name, error)
            else:
                report.writes.setdefault(source.name, []).append(future.result())
    log.info("%s: %s", cycle_name, report.summary())
    job.store.ledger.add_note(CYCLE_SUMMARIES, cycle_name, report.summary())
    return report


def get_source_counts(job: Job, sources: Sequence[Source]) -> DataFrame:
    """Return unaggregated ``source_name``, ``scope_id``, ``collected`` and ``ingested`` rows. No raw table is read.

    ``collected`` comes from the input counts saved by each load and ``ingested`` from the table's current contents,
    so comparing their sums is an independent check of the store.
    """
    count_dfs = [
        job.store.spark.range(0).selectExpr(
            "'' AS source_name", "'' AS scope_id", "0L", "0L"
        )
    ]
    for source in sources:
        for loader in source.loaders:
            keys = source.account_keys(loader)
            count_dfs.append(job.stored(loader).select(*keys, F.lit(0), F.lit(1)))
            count_dfs.append(
                _read_collected_counts(job, loader, keys).select("*", F.lit(0))
            )
    return reduce(DataFrame.union, count_dfs).toDF(
        "source_name", "scope_id", "collected", "ingested"
    )


def _read_collected_counts(
    job: Job, loader: Loader, keys: Sequence[Column]
) -> DataFrame:
    """Read the saved input counts. Loads written by other jobs have none, so their stored rows are counted instead."""
    store, table = job.store, loader.table
    counted_loads = store.ledger.loads_with(COUNTS, table.name, loader.name)
    ddl = f"{LOAD_ID} string, event_date date, source_name string, scope_id string, count bigint"
    counts_df = store.ledger.read_part(
        COUNTS, ddl, counted_loads if loader.follows else counted_loads[-1:]
    )
    if not loader.follows:
        return counts_df.select("source_name", "scope_id", "count")
    counts_df = store.without_retired(table, counts_df).select(
        "source_name", "scope_id", "count"
    )
    if not (
        uncounted_loads := set(store.ledger.loads(table.name)) - set(counted_loads)
    ):
        return counts_df
    uncounted_df = store.read_with_folders(table).where(
        F.col(LOAD_ID).isin(*map(load_id, uncounted_loads))
    )
    return counts_df.union(uncounted_df.select(*keys, F.lit(1)))


def aggregate_source_counts(counts_df: DataFrame) -> DataFrame:
    """Sum the output of ``get_source_counts`` by source and scope."""
    sums = (F.sum(column).alias(column) for column in ("collected", "ingested"))
    return counts_df.groupBy("source_name", "scope_id").agg(*sums)
