"""General-purpose column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def total(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0.0))


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))
