"""Compute exact quantiles per group without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pagefold.operators.skew import RunningAggregate, SlicedWindow


def exact_quantiles(
    rows: DataFrame, group_keys: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's ``n_rows``, non-null ``n_values`` and the value at rank ceil(q * n) for each quantile q."""
    histogram = rows.groupBy(*group_keys, value).agg(
        expr("count(*) AS n_rows"), count(value).alias("weight")
    )
    ranked = SlicedWindow(group_keys, [value]).with_running(
        histogram,
        last_place=RunningAggregate(F.sum, "weight"),
        n=RunningAggregate(F.sum, "weight", "whole"),
    )
    quantile_exprs = (
        expr(
            f"min(IF(last_place * {q.denominator} >= n * {q.numerator}, {value}, NULL)) AS {name}"
        )
        for name, q in quantiles.items()
    )
    return ranked.groupBy(*group_keys).agg(
        expr("sum(n_rows) AS n_rows"), expr("sum(weight) AS n_values"), *quantile_exprs
    )
