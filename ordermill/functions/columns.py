"""Helpers for referencing and adding columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def built_once[T](builder: Callable[..., T]) -> Callable[..., T]:
    """Memoize the expressions returned by ``builder``, keyed by Spark context and arguments.

    Each operator in an expression is a call into the JVM. The rules need hundreds of these calls,
    which would otherwise be repeated for every streaming micro-batch. Calls with unhashable
    arguments, such as columns, bypass the cache.
    """
    cached_builder = lru_cache(maxsize=256)(lambda _context, *args: builder(*args))

    @wraps(builder)
    def wrapper(*args) -> T:
        try:
            hash(args)
        except TypeError:
            return builder(*args)
        return cached_builder(SparkContext.getOrCreate(), *args)

    return wrapper


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Catalyst's predicate pushdown inlines projected expressions into filters. Generator output is
    not inlined, so the expression is wrapped in a single-element explode.
    """
    return df.withColumn(name, explode(array(expr)))
