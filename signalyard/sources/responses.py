"""Responses from API detail endpoints, each describing a single item, workspace, session or application."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.operators.joins import join_lookup
from signalyard.operators.latest import latest_by

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_NOT_FOUND = 404


def get_latest_calls(responses_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return the latest response per endpoint and object, regardless of HTTP status."""
    filtered_df = responses_df.where(F.col("endpoint").isin(*endpoints))
    return latest_by(
        filtered_df, ["endpoint", "object_id"], ["fetched_at", "response_id"]
    )


def parse_latest_responses(responses_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return the result of ``get_latest_calls`` with each body parsed into ``content``.

    ``content`` is null for malformed bodies and for failed calls, whose body is only an error payload. A failed call
    supersedes earlier successful ones, because their content may be stale.
    """
    latest_df = get_latest_calls(responses_df, *endpoints)
    return js.with_parsed_json(
        latest_df, F.when(F.col("http_status") == HTTP_OK, F.col("body")), "content"
    ).drop("body")


def with_details(
    df: DataFrame,
    join_key: str,
    responses_df: DataFrame,
    endpoint: str,
    fields: Mapping[str, Column],
    fallbacks: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Enrich each row with ``fields`` extracted from the ``content`` of the latest response for its ``join_key``.

    If the call is missing, failed or did not return a JSON object, ``no_details`` is true and each field defaults
    to its value in ``fallbacks``, or to null.
    """
    valid_df = parse_latest_responses(responses_df, endpoint).where(
        js.is_object("content")
    )
    details_df = valid_df.select(
        F.col("object_id").alias(join_key),
        *(value.alias(name) for name, value in fields.items()),
        F.lit(False).alias("no_details"),
    )
    joined_df = join_lookup(df, details_df, join_key).fillna({"no_details": True})
    return joined_df.withColumns(
        {
            name: F.when(F.col("no_details"), value).otherwise(F.col(name))
            for name, value in (fallbacks or {}).items()
        }
    )
