"""Item types and inventory lookups shared by other jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Item type values as they appear in the inventory.
ORCHESTRATION = "DataPipeline"
DATA_FLOW = "Dataflow"
SEMANTIC_MODEL = "SemanticModel"
NOTEBOOK = "Notebook"
SPARK_JOB = "SparkJobDefinition"
LAKEHOUSE = "Lakehouse"
WAREHOUSE = "Warehouse"
MIRRORED_DATABASE = "MirroredDatabase"
EVENTHOUSE = "Eventhouse"
REAL_TIME_TYPES = (EVENTHOUSE, "KQLDatabase", "Eventstream")
MACHINE_LEARNING_TYPES = ("MLModel", "MLExperiment")


def filter_by_type(items: DataFrame, *item_types: str) -> DataFrame:
    """Filter items to the given types (case-sensitive); return all items if no type is given."""
    return items.where(F.col("item_type").isin(*item_types)) if item_types else items


def select_item_labels(items: DataFrame, *item_types: str) -> DataFrame:
    """Return a lookup table of ``item_id``, ``item_type``, ``item_name`` and ``item_workspace_id``."""
    return filter_by_type(items, *item_types).selectExpr(
        "item_id",
        "item_type",
        "display_name AS item_name",
        "workspace_id AS item_workspace_id",
    )


def with_item_labels(df: DataFrame, items: DataFrame) -> DataFrame:
    """Left join ``select_item_labels`` on ``item_id``, replacing any existing labels; null for unknown items."""
    df = df.drop("item_type", "item_name", "item_workspace_id")
    # Rows with a null join key bypass the join to avoid skew: they would all be shuffled to one partition.
    labelled = df.where(F.isnotnull("item_id")).join(
        select_item_labels(items), "item_id", "left"
    )
    return labelled.unionByName(df.where(F.isnull("item_id")), allowMissingColumns=True)
