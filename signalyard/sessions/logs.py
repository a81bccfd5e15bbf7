"""Line-level ingestion of downloaded session logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import is_any_of, trim_white_space
from signalyard.plans.loading import Job, Loader
from signalyard.settings import DEFAULTS, Settings
from signalyard.storage.tables import Table


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds."""
    return F.split(text, "\n")


def extract_log_tails(
    logs: DataFrame, log_types: Sequence[str], tail_lines: int
) -> DataFrame:
    """Return the last lines of each log, trimmed. Blank lines are dropped but still count towards line numbers.

    A log whose type is not in ``log_types`` produces a single row flagged ``unsupported_type``.
    """
    is_supported = is_any_of("log_type", log_types)
    tail = F.when(is_supported, F.substring_index("log_text", "\n", -tail_lines))
    lines = logs.select(
        F.col("fetched_at").alias("collected_at"),
        "log_id",
        "workspace_id",
        "session_id",
        "log_type",
        (~is_supported).alias("unsupported_type"),
        F.posexplode_outer(F.transform(split_lines(tail), trim_white_space)).alias(
            "place", "log_message"
        ),
    )
    filtered_lines = lines.where("unsupported_type OR log_message != ''")
    return filtered_lines.withColumn("line_number", F.col("place") + 1).drop("place")


LOG_LINES = Loader(
    Table(
        "session_log_lines",
        """collected_at timestamp, log_id bigint, workspace_id string, session_id string, log_type string,
        line_number int, log_message string""",
        time_column="collected_at",
    ),
    lambda raw, settings: extract_log_tails(
        raw["session_logs"], settings.log_types, settings.log_tail_lines
    ),
    follows="session_logs",
    skip_flags=("unsupported_type",),
    in_time_order=True,
)

UNSUPPORTED_LOGS = Loader(
    Table(
        "unsupported_logs",
        "fetched_at timestamp, log_id bigint, workspace_id string, session_id string, log_type string",
        time_column="fetched_at",
    ),
    lambda raw, settings: raw["session_logs"].where(
        ~is_any_of("log_type", settings.log_types)
    ),
    follows="session_logs",
    in_time_order=True,
)


def ingest_session_logs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load each log's tail, where failures appear, as numbered lines. Record logs of unsupported types separately."""
    return Job.open(spark, data_dir, store_dir, settings).load(
        LOG_LINES, UNSUPPORTED_LOGS
    )
