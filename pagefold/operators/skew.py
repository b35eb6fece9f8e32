"""Skew-resistant joins and ordered windows for data where one key holds a large share of all rows.

Every archive has hot keys: the empty body, an error page, the largest site, its front page.
A plain window would sort all rows of each hot key in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    struct,
    when,
    xxhash64,
)

NUM_SALTS = 1024
ROWS_PER_SLICE = 2**14


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits them only if both inputs come directly from a shuffle and nothing downstream relies on
    the join's partitioning, which rules out any join adjacent to an aggregation on the same key. Adding
    the key's hash to the join keys forces dedicated shuffles for the join. Small inputs are still
    broadcast once Spark has measured their size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        other.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    For limits up to 1000, Spark applies the group limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(f"place <= {limit}")


def mark_first(
    rows: DataFrame, keys: Sequence[str], order_by: str, name: str
) -> DataFrame:
    """Add the flag ``name``, true for each group's row with the lowest value in the unique column ``order_by``.

    Rows are ranked within salted subgroups, and only each subgroup's first row is ranked across the group.
    """
    salted = rows.withColumn("_salt", expr(f"pmod(xxhash64({order_by}), {NUM_SALTS})"))
    salted_window = Window.partitionBy("_salt", *keys).orderBy(order_by)
    group_window = Window.partitionBy(*keys, expr("IF(_won, NULL, _salt)")).orderBy(
        order_by
    )
    return (
        salted.withColumn("_won", F.row_number().over(salted_window) == 1)
        .withColumn(name, col("_won") & (F.row_number().over(group_window) == 1))
        .drop("_salt", "_won")
    )


def with_balanced_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a slice id that splits each key's rows into consecutive slices of at most ``ROWS_PER_SLICE`` rows.

    This requires a distributed sort, which stays balanced regardless of skew. ``order`` must be unique
    within each key, so that a retried task produces the same slice boundaries.
    """
    sorted_rows = rows.orderBy(xxhash64(*keys), *keys, *order)
    return sorted_rows.withColumn(
        name, expr(f"monotonically_increasing_id() div {ROWS_PER_SLICE}")
    )


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value per key, over the window frame given by ``span``."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    span: Literal["before", "so_far", "from_here", "whole"] = "so_far"


@dataclass(frozen=True)
class SlicedWindow:
    """An ordered window per key that avoids shuffling all rows of a hot key to one task.

    Each key's rows are split into consecutive slices that are processed independently. Only one or
    two rows per slice are grouped by key to propagate results across slice boundaries.

    Slices come from ``with_balanced_slices`` by default. If an expression already bounds their size,
    such as the hour when a key has one row per second, pass it as ``slice_by`` to skip that step.
    It must be non-null and non-decreasing along ``order``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column | None = None

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the given columns from the preceding row, or null for a key's first row."""
        values = struct(*columns)
        slice_window = self._slices().orderBy(*self.order)
        lagged = self._sliced(rows).withColumns(
            {
                "previous": lag(values).over(slice_window),
                "_followed": lead("_slice").over(slice_window),
            }
        )
        boundary_window = self._meeting(
            "previous IS NULL OR _followed IS NULL"
        ).orderBy(*self.order)
        previous = coalesce("previous", lag(values).over(boundary_window))
        return lagged.withColumn("previous", previous).drop("_slice", "_followed")

    def with_running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate.

        Partial aggregates are computed within each slice. A window over each slice's first row then
        aggregates the slice totals per key, and that offset is merged into every row of the slice.
        """
        slice_window = self._slices()
        head_window = self._meeting("_head")
        partials = {
            "_head": F.row_number().over(slice_window.orderBy(*self.order)) == 1
        }
        offsets, merged = {}, {}
        for name, (aggregate, value, span) in columns.items():
            total_col = f"_{name}_total"
            offset_col = f"_{name}_outside"
            partials[total_col] = aggregate(value).over(slice_window)
            offsets[offset_col] = when(
                col("_head"),
                aggregate(total_col).over(
                    _build_window_frame(head_window, ["_slice"], span, False)
                ),
            )
            merged[name] = F.max(offset_col).over(slice_window)
            if span != "whole":
                partials[name] = aggregate(value).over(
                    _build_window_frame(
                        slice_window, self.order, span, span != "before"
                    )
                )
                merged[name] = _MERGE_FUNCTIONS[aggregate](col(name), merged[name])
        result = self._sliced(rows).withColumns(partials).withColumns(offsets)
        return result.withColumns(merged).drop(
            "_slice", *(partials.keys() - columns.keys()), *offsets
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if self.slice_by is None:
            return with_balanced_slices(rows, self.keys, self.order, "_slice")
        return rows.withColumn("_slice", self.slice_by)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.keys)

    def _meeting(self, condition: str) -> WindowSpec:
        """Return a window that partitions rows matching ``condition`` by key, and all others by key and slice."""
        return Window.partitionBy(*self.keys, expr(f"IF({condition}, NULL, _slice)"))


def _build_window_frame(
    window: WindowSpec, order: Sequence[str], span: str, include_current: bool
) -> WindowSpec:
    if span == "whole":
        return window
    # A growing frame over the reversed order runs in linear time; Spark recomputes a shrinking frame for every row.
    direction = desc if span == "from_here" else asc
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_MERGE_FUNCTIONS = {F.sum: _add, F.min: least, F.max: greatest}
