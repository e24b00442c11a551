"""Null checks on key columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*cols: str) -> Column:
    """Return a predicate requiring all columns to be non-null. Supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in cols))
