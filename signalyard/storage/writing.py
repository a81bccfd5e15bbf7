"""Write rows conformed to a table schema and collect write metrics in the same pass."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from signalyard.storage.tables import EVENT_DATE, Table


@dataclass(frozen=True)
class WriteOptions:
    """Filtering, metrics and partitioning options for a write.

    Attributes:
        skip_flags: Boolean columns that mark rows to skip and count as failed.
        count_flags: Boolean columns that are counted without filtering any rows.
        in_time_order: Whether each input partition spans only a few days, as when rows are still in ingestion order.
            Such input is written without a shuffle. Other input is first repartitioned by day, to avoid writing one
            small file per task per day.
        gathered: Whether the input still has the partitioning and ``event_date`` column produced by calling
            ``repartition_by_day`` with keys.
    """

    skip_flags: tuple[str, ...] = ()
    count_flags: tuple[str, ...] = ()
    in_time_order: bool = False
    gathered: bool = False


CLUSTER_BY_DAY = WriteOptions()
TIME_ORDERED_INPUT = WriteOptions(in_time_order=True)


@dataclass(frozen=True)
class WriteReport:
    """Row counts for one write, where ``collected`` (the input count) equals ``written`` plus ``failed``.

    ``invalid`` counts written rows with a null in a required column. ``flags`` counts input rows per flag, and
    ``written_flags`` counts written rows per count-only flag.
    """

    table: str
    collected: int = 0
    written: int = 0
    failed: int = 0
    invalid: int = 0
    flags: Mapping[str, int] = field(default_factory=dict)
    written_flags: Mapping[str, int] = field(default_factory=dict)

    def __str__(self) -> str:
        counts = {
            "collected": self.collected,
            "written": self.written,
            "failed": self.failed,
            **self.flags,
        }
        return f"{self.table}: " + ", ".join(
            f"{count} {name}" for name, count in counts.items()
        )


def repartition_by_day(rows: DataFrame, time_column: str, *keys: str) -> DataFrame:
    """Repartition rows by date. Adaptive query execution coalesces small partitions and splits skewed ones.

    With ``keys``, range-partition by date and those keys instead, and keep the ``event_date`` column. Grouping by
    ``event_date`` and the keys then needs no further shuffle and leaves the rows in write order.
    """
    df = rows.withColumn(EVENT_DATE, F.to_date(time_column))
    return (
        df.repartitionByRange(EVENT_DATE, *keys)
        if keys
        else df.hint("rebalance", EVENT_DATE).drop(EVENT_DATE)
    )


def write_rows(
    table: Table, rows: DataFrame, url: str, options: WriteOptions
) -> WriteReport:
    """Write rows as Parquet to a staging directory.

    Rows with a skip flag set or a null timestamp are dropped and counted as failed.
    """
    flags = [*options.skip_flags, *options.count_flags]
    rows = (
        table.conform(rows, *flags, EVENT_DATE)
        if options.gathered
        else table.conform(rows, *flags)
    )
    skip_conditions = [F.col(flag).eqNullSafe(True) for flag in options.skip_flags]
    partition_columns = {}
    if table.time_column:
        skip_conditions.append(F.isnull(table.time_column))
        # Reuse the date column of pre-partitioned input; recomputing it would make Spark sort the rows again.
        partition_columns[EVENT_DATE] = (
            F.col(EVENT_DATE) if options.gathered else F.to_date(table.time_column)
        )
        rows = (
            rows
            if options.in_time_order or options.gathered
            else repartition_by_day(rows, table.time_column)
        )
    is_skipped = _any_of(skip_conditions)
    is_invalid = ~is_skipped & _any_of([F.isnull(column) for column in table.required])

    # Collect metrics in the final stage, after any shuffle, so the counts stay exact when lost tasks are retried.
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("collected"),
        F.count_if(is_skipped).alias("failed"),
        F.count_if(is_invalid).alias("invalid"),
        *(F.count_if(flag).alias(flag) for flag in flags),
        *(
            F.count_if(F.col(flag) & ~is_skipped).alias(f"written_{flag}")
            for flag in options.count_flags
        ),
    )
    output_df = (
        observed_df.where(~is_skipped).drop(*flags).withColumns(partition_columns)
    )
    output_df.write.partitionBy(*partition_columns).parquet(url, mode="append")

    counts = observation.get
    return WriteReport(
        table=table.name,
        collected=counts["collected"],
        written=counts["collected"] - counts["failed"],
        failed=counts["failed"],
        invalid=counts["invalid"],
        flags={flag: counts[flag] for flag in flags},
        written_flags={flag: counts[f"written_{flag}"] for flag in options.count_flags},
    )


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
