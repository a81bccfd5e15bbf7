"""Audits of the raw tables for data freshness, unparseable timestamps and malformed IDs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import GUID, is_non_empty, matches
from signalyard.functions.times import DAY, HOUR, read_time
from signalyard.plans.loading import Job, Loader
from signalyard.session import truncate_lineage
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import RawTables
from signalyard.sources.schemas import RAW_SCHEMAS
from signalyard.storage.tables import Table

AUDITED_TIMESTAMP_COLUMNS = {
    "job_runs": ["start_time_utc", "end_time_utc"],
    "audit_events": ["creation_time"],
    "livy_sessions": ["submission_time"],
}
AUDITED_ID_COLUMNS = [
    "event_id",
    "workspace_id",
    "caller_workspace_id",
    "capacity_id",
    "object_id",
    "artifact_id",
]

UNPARSEABLE_TIMESTAMPS = Table(
    "unreadable_times",
    "field_name string, text string, occurrences bigint",
    time_column=None,
)


def classify_id(column: Column | str) -> Column:
    """Classify an ID as "missing" (null or empty), "valid" (an exact GUID match) or "invalid"."""
    return (
        F.when(~is_non_empty(column), "missing")
        .when(matches(column, GUID), "valid")
        .otherwise("invalid")
    )


def find_malformed_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the rows that have an invalid ID, listing the affected columns in ``invalid_columns``."""
    invalid_columns = [F.when(classify_id(name) == "invalid", name) for name in columns]
    malformed_df = df.where(F.coalesce(*invalid_columns).isNotNull())
    return malformed_df.withColumn(
        "invalid_columns", F.array_compact(F.array(*invalid_columns))
    )


MALFORMED_EVENTS = Loader(
    Table(
        "quarantined_events",
        f"{RAW_SCHEMAS['audit_events']}, invalid_columns array<string>",
        "fetched_at",
    ),
    lambda raw, settings: find_malformed_ids(raw["audit_events"], AUDITED_ID_COLUMNS),
    follows="audit_events",
)


def audit_guid_ids(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the valid, missing and malformed IDs in the audit feed, and quarantine events with malformed IDs.

    Malformed IDs silently fail to match in joins.
    """
    job = Job.open(spark, data_dir, store_dir)
    job.run(MALFORMED_EVENTS)
    id_counts_df = (
        job.raw["audit_events"]
        .unpivot([], AUDITED_ID_COLUMNS, "field_name", "id")
        .groupBy("field_name", "id")
        .count()
    )
    return id_counts_df.groupBy("field_name", classify_id("id").alias("verdict")).agg(
        F.sum("count").alias("row_total"), F.count("id").alias("distinct_values")
    )


def audit_timestamps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count missing, parseable and unparseable timestamps per column and fetch date, and save the unparseable values.

    A rise in unparseable values means that a service has changed its format and the lookback filter is dropping its rows.
    """
    job = Job.open(spark, data_dir, store_dir)
    unpivoted_dfs = (
        job.raw[table]
        .unpivot("fetched_at", columns, "column", "text")
        .selectExpr(
            f"concat('{table}.', column) AS field_name",
            "date(fetched_at) AS fetch_date",
            "text",
        )
        for table, columns in AUDITED_TIMESTAMP_COLUMNS.items()
    )
    parsed_df = reduce(DataFrame.union, unpivoted_dfs).withColumn(
        "time", read_time("text")
    )
    unparseable_text = F.when(
        F.isnull("time") & is_non_empty(F.trim("text")), F.col("text")
    ).alias("text")
    # Compute both outputs in one pass: each unparseable string gets its own group, and all other values group under null.
    stats_df = truncate_lineage(
        parsed_df.groupBy("field_name", "fetch_date", unparseable_text).agg(
            F.count("*").alias("total"),
            F.count("time").alias("readable"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    unparseable_groups = stats_df.where(F.isnotnull("text")).groupBy(
        "field_name", "text"
    )
    job.store.replace(
        UNPARSEABLE_TIMESTAMPS,
        unparseable_groups.agg(F.sum("total").alias("occurrences")),
    )
    return stats_df.groupBy("field_name", "fetch_date").agg(
        F.sum("total").alias("total_values"),
        F.expr("sum(IF(text IS NULL, total - readable, 0))").alias("missing_values"),
        F.sum("readable").alias("readable_values"),
        F.expr("sum(IF(text IS NULL, 0, total))").alias("unreadable_values"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def audit_arrivals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return total, last-day and last-hour row counts per raw table, to verify that every collector is running."""
    raw = RawTables(spark, data_dir)
    fetched_at = F.col("fetched_at")
    count_dfs = (
        raw[name].select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("total_rows"),
            F.count_if(fetched_at > as_of - DAY).alias("rows_last_day"),
            F.count_if(fetched_at > as_of - HOUR).alias("rows_last_hour"),
            F.count_if(fetched_at.isNull()).alias("rows_without_time"),
            F.max(fetched_at).alias("last_fetched"),
        )
        for name in RAW_SCHEMAS
    )
    return reduce(DataFrame.union, count_dfs)
