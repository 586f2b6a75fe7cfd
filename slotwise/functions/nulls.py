"""Null checks across multiple columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that every column is non-null, as required for a join key to match."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
