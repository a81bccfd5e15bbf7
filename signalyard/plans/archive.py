"""Archive raw telemetry and enforce each table's retention period."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from signalyard.plans.loading import Job, Loader
from signalyard.session import gather_results
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.schemas import RAW_SCHEMAS
from signalyard.storage.retention import expire_and_count
from signalyard.storage.tables import Table


def _build_archive_loader(
    name: str, retention_days: int, source_table: str, condition: str = "true"
) -> Loader:
    return Loader(
        Table(
            name,
            RAW_SCHEMAS[source_table],
            time_column="fetched_at",
            retention_days=retention_days,
        ),
        lambda raw, settings: raw[source_table].where(condition),
        follows=source_table,
        in_time_order=True,
    )


ARCHIVE_LOADERS = (
    _build_archive_loader("audit_events", 30, "audit_events"),
    _build_archive_loader("job_runs", 30, "job_runs"),
    _build_archive_loader(
        "mirror_status", 60, "detail_responses", "endpoint = 'mirror_status'"
    ),
    _build_archive_loader("lineage", 90, "detail_responses", "endpoint = 'lineage'"),
    _build_archive_loader("role_assignments", 90, "role_assignments"),
)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Archive new raw runs, events, responses and grants, expire rows past retention, and report what was removed.

    Expired rows are no longer visible to any reader of the store. Their files are deleted only if this run wrote them.
    Files from earlier runs are retired (soft-deleted) with a warning, and ``signalyard expire`` lists them for deletion.
    """
    job = Job.open(spark, data_dir, store_dir, settings)

    def archive_and_expire(loader: Loader) -> DataFrame:
        job.run(loader)
        return expire_and_count(job.store, loader.table, settings.as_of)

    actions = [partial(archive_and_expire, loader) for loader in ARCHIVE_LOADERS]
    return reduce(
        DataFrame.union, gather_results(spark, actions, settings.parallel_writes)
    )
