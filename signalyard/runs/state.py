"""A table of each run's current state, maintained by upserting overlapping polls."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.plans.loading import Job
from signalyard.runs.records import with_run_times
from signalyard.settings import DEFAULTS, Settings, SettingsError
from signalyard.storage.store import REVISION, Store
from signalyard.storage.tables import Table

MERGES_PER_COMPACTION = 100

RUN_STATE = Table(
    "run_state",
    """run_id string, workspace_id string, item_id string, status string, start_time timestamp, end_time timestamp,
    duration_ms bigint, failure_reason string, first_seen timestamp, last_seen timestamp""",
    time_column="first_seen",
)


def read_run_states(store: Store) -> DataFrame:
    """Read the current run states, deduplicated to one row per run."""
    return _deduplicate_states(store.read(RUN_STATE))


def upsert_polls(
    store: Store, polls: DataFrame, commit_metadata: dict | None = None
) -> None:
    """Upsert polled runs into the state table. The merge is idempotent and order-independent.

    Each merge writes only the polled runs, and ``read_run_states`` selects the latest version (merge-on-read).
    Every ``MERGES_PER_COMPACTION`` merges, the table is compacted to one row per run.
    """
    poll_time = F.col("fetched_at")
    states = RUN_STATE.conform(
        with_run_times(polls).withColumns(
            {"first_seen": poll_time, "last_seen": poll_time}
        )
    )
    should_compact = (
        len(store.ledger.loads(RUN_STATE.name)) + 1
    ) % MERGES_PER_COMPACTION == 0
    if should_compact:
        states = states.unionByName(store.read(RUN_STATE))
    store.revise(
        RUN_STATE,
        store.days(RUN_STATE) if should_compact else (),
        _deduplicate_states(states),
        commit_metadata,
    )


def _deduplicate_states(states: DataFrame) -> DataFrame:
    merged_states = states.groupBy("run_id").agg(
        F.max_by(
            F.struct(*states.drop("run_id", "first_seen").columns), "last_seen"
        ).alias("newest"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged_states.select("run_id", "first_seen", "newest.*").select(
        *RUN_STATE.columns
    )


def _split_by_poll_time(polls: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the polls into batches that cover equal intervals of poll time."""
    poll_time = F.col("fetched_at")
    epoch_seconds = F.unix_seconds("fetched_at")
    min_ts, max_ts = (
        polls.agg(F.min(epoch_seconds), F.max(epoch_seconds)).fillna(0).first()
    )
    bounds = (
        F.timestamp_seconds(F.lit(min_ts + (max_ts + 1 - min_ts) * i // num_batches))
        for i in range(num_batches + 1)
    )
    return [
        polls.where((poll_time >= start) & (poll_time < end))
        for start, end in pairwise(bounds)
    ]


def upsert_run_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    loads: int = 2,
) -> DataFrame:
    """Incrementally upsert new polls into the run state table.

    The backlog is split by poll time into ``loads`` batches, each committed atomically. A restart resumes after the
    last committed batch, and the source files are marked as processed when the final batch commits.
    """
    if loads < 1:
        raise SettingsError("loads must be at least 1")
    job = Job.open(spark, data_dir, store_dir, settings)
    if files := job.store.ledger.unread(
        RUN_STATE.name, REVISION, job.raw.files("job_runs")
    ):
        backlog = {"files": files, "loads": loads}
        last_revision = job.store.last_revision(RUN_STATE)
        num_merged = (
            last_revision["merged"] if last_revision.get("backlog") == backlog else 0
        )
        batches = _split_by_poll_time(
            job.raw.only_files("job_runs", files)["job_runs"], loads
        )
        for batch_num, polls in enumerate(batches[num_merged:], start=num_merged + 1):
            commit_metadata = (
                {"files": files}
                if batch_num == loads
                else {"backlog": backlog, "merged": batch_num}
            )
            upsert_polls(job.store, polls, commit_metadata)
    return read_run_states(job.store)
