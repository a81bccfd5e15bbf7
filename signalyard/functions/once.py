"""A predicate pushdown barrier that prevents expensive expressions from being recomputed."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that filters on the resulting column cannot be pushed down.

    Spark would otherwise inline the whole expression into each such filter. Filters on other columns are still
    pushed down to the scan. The column is computed even if it is unused.
    """
    return F.explode(F.array(expr))
