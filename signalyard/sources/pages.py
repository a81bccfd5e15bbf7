"""Parsing of landed list responses (one row per page) into individual elements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.operators.latest import earliest_by


def filter_by_feed(pages: DataFrame, feed: str) -> DataFrame:
    """Return the pages of the given feed."""
    return pages.where(F.col("feed") == feed)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``, keeping the earliest delivery."""
    return earliest_by(pages, ["page_id"], ["fetched_at"])


def explode_page_elements(pages: DataFrame) -> DataFrame:
    """Explode each page's array into one row per element, with ``element_number``, ``record`` and ``outcome``.

    The array is either the body itself or nested in an envelope. The outcome is "record" for an object and "not_object"
    for any other element. A page without elements produces one row, numbered 0, with outcome "broken" or "empty".
    """
    parsed = js.with_parsed_json(pages, "body", "parsed").withColumn(
        "unreadable", F.isnull("parsed")
    )
    audit_elements = F.when(
        F.col("feed") == "audit_feed", js.elements("parsed", "activityEventEntities")
    )
    elements = F.coalesce(
        js.elements("parsed"), audit_elements.otherwise(js.elements("parsed", "value"))
    )
    exploded = parsed.select(
        *pages.columns,
        "unreadable",
        F.posexplode_outer(elements).alias("place", "record")
    )
    outcome = (
        F.when(F.col("unreadable"), "broken")
        .when(F.isnull("place"), "empty")
        .when(js.is_object("record"), "record")
        .otherwise("not_object")
    )
    element_number = F.coalesce(F.col("place") + 1, F.lit(0))
    return exploded.select(
        *pages.columns,
        element_number.alias("element_number"),
        "record",
        outcome.alias("outcome")
    )


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Return one row per JSON object in each page's array."""
    return explode_page_elements(pages).where(js.is_object("record")).drop("outcome")


def extract_records_and_broken_pages(pages: DataFrame) -> DataFrame:
    """Like ``extract_page_records``, but add a ``broken_page`` row per malformed page so one pass can count both."""
    elements = explode_page_elements(pages).where(
        F.col("outcome").isin("record", "broken")
    )
    return elements.withColumn("broken_page", F.isnull("record")).drop("outcome")
