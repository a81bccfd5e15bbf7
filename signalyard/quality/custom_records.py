"""Validate free-form custom records submitted by other teams and sanitize them for a log store."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.text import safe_name, truncate_text
from signalyard.plans.loading import Job, Loader
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.pages import (
    deduplicate_pages,
    filter_by_feed,
    extract_page_records,
)
from signalyard.storage.tables import Table

log = logging.getLogger(__name__)

# Required keys per record kind, in addition to the timestamp, ID, name and workspace keys.
REQUIRED_KEYS_BY_KIND = {
    "Notebook": ("ExecutionCount", "LastRunTime", "Status"),
    "SemanticModel": ("RefreshCount", "LastRefreshTime", "Status"),
    "User": ("Role", "AssignmentTime"),
    "Datamart": ("TableCount", "RowCount", "LastRefreshTime"),
    "Pipeline": ("OperationCount", "LastRunTime", "Status"),
    "App": ("UserCount", "LastAccessed"),
    "Import": ("RowCount", "Status", "LastImportTime"),
    "Database": ("TableCount", "DataSizeMB", "QueryCount", "IngestionStatus"),
    "Lakehouse": ("TableCount", "FilesCount", "StorageSizeGB", "LastRefreshTime"),
    "Gateway": (
        "Status",
        "Version",
        "DataSourceCount",
        "LastHeartbeat",
        "LoadPercentage",
    ),
    "Report": ("ViewCount", "UniqueUsers", "AvgLoadTimeMs", "LastAccessed"),
}
# These kinds are tenant-scoped and have no workspace ID.
TENANT_KINDS = ("Pipeline", "Gateway")
TIME_KEY = "TimeGenerated"
MAX_TEXT_LENGTH = 1000

RECORD_COLUMNS = [
    "page_id",
    "element_number",
    "workspace_id",
    "record_kind",
    "fetched_at",
]
_RECORD_DDL = "page_id bigint, element_number int, workspace_id string, record_kind string, fetched_at timestamp"
TEXT_COLUMNS = ["field_name", "clean_name", "collides", "clean_value", "was_cut"]
_TEXT_DDL = "field_name string, clean_name string, collides boolean, clean_value string, was_cut boolean"


def get_required_keys(kind: str) -> list[str]:
    """Return the sorted required keys for a known record kind."""
    workspace_keys = [] if kind in TENANT_KINDS else ["WorkspaceId"]
    return sorted(
        [
            TIME_KEY,
            f"{kind}Id",
            f"{kind}Name",
            *workspace_keys,
            *REQUIRED_KEYS_BY_KIND[kind],
        ]
    )


def _parse_custom_records(pages_df: DataFrame) -> DataFrame:
    return extract_page_records(deduplicate_pages(filter_by_feed(pages_df, "custom")))


def checked_records(pages_df: DataFrame) -> DataFrame:
    """Return each custom record with its missing required keys. A key with a null value counts as present."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN array{tuple(get_required_keys(kind))}"
        for kind in REQUIRED_KEYS_BY_KIND
    )
    required_keys = F.expr(
        f"CASE record_kind {when_clauses} ELSE array('{TIME_KEY}') END"
    )
    records_df = _parse_custom_records(pages_df).select(
        *RECORD_COLUMNS,
        js.as_json("record").alias("record_json"),
        F.array_except(required_keys, F.map_keys(js.as_map("record"))).alias(
            "missing_keys"
        ),
    )
    return records_df.withColumn("is_valid", F.size("missing_keys") == 0)


def sanitize_fields(pages_df: DataFrame) -> DataFrame:
    """Explode custom records into one row per field, with its sanitized name and, for strings, its truncated value.

    A record with no fields produces one row with a null ``field_name``.
    """
    fields_df = _parse_custom_records(pages_df).select(
        *RECORD_COLUMNS,
        F.explode_outer(js.as_map("record")).alias("field_name", "value"),
    )
    clean_names_df = fields_df.withColumns(
        {"clean_name": safe_name("field_name"), "text": js.text("value")}
    )
    return clean_names_df.withColumns(
        {
            "collides": F.count("*").over(
                Window.partitionBy("page_id", "element_number", "clean_name")
            )
            > 1,
            "clean_value": truncate_text("text", MAX_TEXT_LENGTH),
            "was_cut": F.length("text") > MAX_TEXT_LENGTH,
        }
    )


def safe_records(pages_df: DataFrame) -> DataFrame:
    """Return each custom record as sanitized JSON, with the result for each string field in ``texts``.

    When sanitized names collide, a name that was already valid is kept and the others are suffixed with a hash of the
    original key, so that a key maps to the same column in every record in which it collides.
    """
    suffixed_name = F.concat_ws("_", "clean_name", F.hex(F.xxhash64("field_name")))
    name = F.when(
        F.expr("collides AND field_name != clean_name"), suffixed_name
    ).otherwise(F.col("clean_name"))
    value = F.when(F.col("was_cut"), F.col("clean_value").cast("variant")).otherwise(
        F.col("value")
    )
    entries = F.collect_list(F.when(F.isnotnull("field_name"), F.struct(name, value)))
    text_fields = F.collect_list(F.when(F.isnotnull("text"), F.struct(*TEXT_COLUMNS)))
    fields_by_record = sanitize_fields(pages_df).groupBy(*RECORD_COLUMNS)
    return fields_by_record.agg(
        F.to_json(F.map_from_entries(entries)).alias("record_json"),
        text_fields.alias("texts"),
    )


VALIDATED_RECORDS = Loader(
    Table(
        "checked_records",
        f"{_RECORD_DDL}, record_json string, is_valid boolean, missing_keys array<string>",
        "fetched_at",
    ),
    lambda raw, settings: checked_records(raw["landed_pages"]).withColumn(
        "lacks_keys", ~F.col("is_valid")
    ),
    follows="landed_pages",
    identity=("page_id",),
    count_flags=("lacks_keys",),
)

SANITIZED_RECORDS = Loader(
    Table(
        "safe_records",
        f"{_RECORD_DDL}, record_json string, texts array<struct<{_TEXT_DDL}>>",
        "fetched_at",
    ),
    lambda raw, settings: safe_records(raw["landed_pages"]),
    follows="landed_pages",
    identity=("page_id",),
)

MISSING_KEYS = Table(
    "missing_keys",
    "record_kind string, missing_key string, records bigint",
    time_column=None,
)


def validate_required_keys(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the custom records, flag those missing a required key, and save the count for each missing key."""
    job = Job.open(spark, data_dir, store_dir, settings)
    if invalid_count := job.run(VALIDATED_RECORDS).flags.get("lacks_keys"):
        log.warning("%d handed-in records lack a required key", invalid_count)
    records_df = job.store.read(VALIDATED_RECORDS.table)
    missing_df = records_df.select(
        "record_kind", F.explode("missing_keys").alias("missing_key")
    )
    job.store.replace(
        MISSING_KEYS,
        missing_df.groupBy("record_kind", "missing_key").agg(
            F.count("*").alias("records")
        ),
    )
    return records_df.select(
        "page_id", "element_number", "record_kind", "is_valid", "missing_keys"
    )


def sink_safe_fields(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store custom records sanitized to a log store's name and length limits, and return one row per string field."""
    records_df = Job.open(spark, data_dir, store_dir, settings).load(SANITIZED_RECORDS)
    return records_df.select("page_id", "element_number", F.inline("texts"))
