"""Helpers to avoid evaluating expensive expressions more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination in array lambdas."""
    return transform(array(value), body)[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into the filter, which would reparse a page
    for every predicate on the result. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, explode(array(value)))
