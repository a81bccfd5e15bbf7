"""The definition of a stored table: its schema, partitioning and retention."""

from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

EVENT_DATE = "event_date"


@dataclass(frozen=True)
class Table:
    """An output table definition.

    Attributes:
        name: The table's directory name in the store.
        ddl: The schema as a DDL string.
        time_column: The timestamp column used for UTC date partitioning and retention; ``None`` for a table that is
            overwritten in full.
        retention_days: The number of days to retain rows.
        required: Columns expected to be non-null. Rows with a null in any are counted as invalid but still written.
    """

    name: str
    ddl: str
    time_column: str | None = "time_generated"
    retention_days: int = 30
    required: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, fields: dict[str, Any]) -> Self:
        """Create a table definition from a parsed JSON object."""
        return cls(**{**fields, "required": tuple(fields["required"])})

    @cached_property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.ddl)
        }

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the declared columns in schema order, followed by ``extra_columns`` unchanged.

        Missing columns and values that cannot be cast become null; other undeclared columns are dropped.
        """
        input_columns = set(df.columns)
        cast_exprs = (
            f"try_cast({f'`{name}`' if name in input_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in self.types.items()
        )
        return df.selectExpr(*cast_exprs, *extra_columns)
