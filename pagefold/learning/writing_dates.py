"""Estimate when an undated fragment was written.

Posts appear in chronological order, so neighbouring dated fragments are a much stronger signal than
the crawl date. Each fragment gets an *anchor* timestamp from the best evidence on its page. The
median residual between the actual date and the anchor is learned per evidence type from the dated
fragments, each of which is anchored without its own date (leave-one-out).
"""

from __future__ import annotations

from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pagefold.learning.classifier import is_held_out
from pagefold.operators.quantiles import exact_quantiles

# The distance to a dated neighbour is capped at this many fragments.
MAX_DISTANCE = 4

_GROUP_COLUMNS = ["evidence", "distance"]
_MIN_EPOCH_SECONDS = -62135596800


def add_anchor_dates(fragments: DataFrame) -> DataFrame:
    """Compute ``held_out``, ``evidence``, ``distance`` and ``anchor`` (epoch seconds) for ``date_fragments`` rows."""
    known_date = "IF(date_level = 1 AND NOT held_out, struct(frag_index AS place, unix_seconds(best_date) AS at), NULL)"
    neighbor_exprs = (
        f"last({known_date}, true) OVER (PARTITION BY content ORDER BY frag_index {direction} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {side}"
        for side, direction in (("above", "ASC"), ("below", "DESC"))
    )
    interpolated = "above.at + (below.at - above.at) * (frag_index - above.place) div (below.place - above.place)"
    cases = (
        ("above IS NOT NULL AND below IS NOT NULL", "between", "0", interpolated),
        ("above IS NOT NULL", "above", "frag_index - above.place", "above.at"),
        (
            "page_published_date IS NOT NULL",
            "published",
            "0",
            "unix_seconds(page_published_date)",
        ),
        ("below IS NOT NULL", "below", "below.place - frag_index", "below.at"),
        ("true", "captured", "frag_index", "unix_seconds(first_captured)"),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN "
        f"struct('{evidence}' AS evidence, least({distance}, {MAX_DISTANCE}) AS distance, {anchor} AS anchor)"
        for condition, evidence, distance, anchor in cases
    )
    return (
        fragments.withColumn(
            "held_out", expr("date_level = 1") & is_held_out("frag_text_id")
        )
        .selectExpr("*", *neighbor_exprs)
        .withColumn("choice", expr(f"CASE {when_clauses} END"))
        .select(
            "content",
            "frag_index",
            "held_out",
            "first_captured",
            "best_date",
            "date_level",
            "choice.*",
        )
    )


def estimate_dates(anchored: DataFrame) -> DataFrame:
    """Return undated and held-out fragments with an ``estimated_date``, capped at their first capture time."""
    residuals = anchored.filter("date_level = 1 AND NOT held_out").withColumn(
        "minutes", expr("(unix_seconds(best_date) - anchor) div 60")
    )
    # Safe to broadcast: at most one row per evidence type and distance, regardless of archive size.
    median_residuals = broadcast(
        exact_quantiles(
            residuals, _GROUP_COLUMNS, "minutes", shift=Fraction(1, 2)
        ).select(*_GROUP_COLUMNS, "shift")
    )
    estimate = f"timestamp_seconds(greatest(anchor + 60 * coalesce(shift, 0), {_MIN_EPOCH_SECONDS}))"
    return (
        anchored.filter("held_out OR date_level > 1")
        .join(median_residuals, _GROUP_COLUMNS, "left")
        .selectExpr(
            "content",
            "frag_index",
            "held_out",
            "first_captured",
            f"least({estimate}, first_captured) AS estimated_date",
            "best_date",
        )
    )


def error_report(estimates: DataFrame) -> dict[str, Any]:
    """Return the median absolute error, in seconds, of the estimate and the capture time on held-out fragments."""
    error_exprs = (
        f"percentile_approx(abs(unix_seconds({prediction_col}) - unix_seconds(best_date)), 0.5) AS {metric}"
        for metric, prediction_col in (
            ("median_error", "estimated_date"),
            ("median_capture_error", "first_captured"),
        )
    )
    return (
        estimates.filter("held_out")
        .selectExpr("count(*) AS held_out", *error_exprs)
        .first()
        .asDict()
    )
