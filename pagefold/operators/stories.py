"""Story detection: term bursts, the events that match them, and near-duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    transform,
    unix_date,
    unix_seconds,
)

from pagefold.functions.dates import first_readable_date
from pagefold.functions.text import terms
from pagefold.operators.skew import skew_join, top_per_group

# Tolerance so that floating-point error does not exclude values exactly at a threshold.
_EPSILON = 1e-9


def detect_term_bursts(
    replies: DataFrame,
    min_texts: int = 5,
    min_lift: float = 3.0,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Find the weeks in which a term's share of new texts is far above its share in the preceding weeks.

    Terms are counted per week before any window runs, so a term has at most one row per calendar week.
    """
    dated_texts = transform(
        expr("filter(objects, o -> size(o.date) > 0 AND o.text IS NOT NULL)"),
        lambda item: struct(
            item["text"].alias("text"),
            first_readable_date(item["date"]).alias("written"),
        ),
    )
    texts = (
        replies.select(inline(dated_texts))
        .filter("written IS NOT NULL")
        .groupBy("text")
        .agg(expr("trunc(min(written), 'week') AS week"))
    )
    lookback_window = (
        Window.partitionBy("term")
        .orderBy(unix_date("week"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )

    def count_by_week(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("term", "week").agg(expr("count(*) AS n_texts"))
        return counts.withColumn(
            "n_before", coalesce(F.sum("n_texts").over(lookback_window), lit(0))
        )

    term_counts = count_by_week(
        texts.withColumn("term", explode(array_distinct(terms("text"))))
    )
    total_counts = count_by_week(texts.withColumn("term", lit(""))).toDF(
        "_", "week", "week_texts", "texts_before"
    )
    return (
        skew_join(term_counts.filter(f"n_texts >= {min_texts}"), total_counts, "week")
        .withColumn(
            "lift",
            expr("n_texts * (texts_before + 1D) / (week_texts * (n_before + 1D))"),
        )
        .filter(col("lift") >= min_lift)
        .select(
            "term", "week", "n_texts", "week_texts", "n_before", "texts_before", "lift"
        )
    )


def match_bursts_to_events(bursts: DataFrame, events: DataFrame) -> DataFrame:
    """Match each burst to the events of the same or previous week whose title contains the burst's term."""
    candidates = events.withColumn(
        "term", explode(array_distinct(terms("title")))
    ).withColumn(
        "week",
        expr(
            "explode(array(trunc(event_date, 'week'), trunc(event_date, 'week') + 7))"
        ),
    )
    return skew_join(candidates, bursts, ["term", "week"], "left_semi").select(
        "term", "week", "event_id", "title", "event_date", "n_domains"
    )


def select_top_burst_matches(matches: DataFrame, max_per_burst: int) -> DataFrame:
    """Return each burst's top matches by number of reporting domains, along with its total match count."""
    top_matches = top_per_group(
        matches,
        ["term", "week"],
        [desc("n_domains"), "event_date", "event_id"],
        max_per_burst,
    )
    match_counts = matches.groupBy("term", "week").agg(expr("count(*) AS n_matches"))
    return top_matches.join(match_counts, ["term", "week"]).select(
        "term", "week", "place", "event_id", "title", "event_date", "n_matches"
    )


def build_title_term_sets(events: DataFrame) -> DataFrame:
    """Return each event with its Unix time in ``second`` and its distinct title ``terms``, rarest first."""
    occurrences = events.select(
        "event_id",
        unix_seconds("event_date").alias("second"),
        explode(array_distinct(terms("title"))).alias("term"),
    )
    return (
        skew_join(occurrences, occurrences.groupBy("term").count(), "term")
        .groupBy("event_id", "second")
        .agg(expr("sort_array(collect_list(struct(count, term))).term AS terms"))
    )


def find_similar_titles(
    term_sets: DataFrame, min_similarity: float = 0.7, max_days: int = 7
) -> DataFrame:
    """Find all event pairs within ``max_days`` whose term sets have at least the given Jaccard ``similarity``.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008):
    with terms sorted rarest first, two similar sets must share a term in their prefixes. Events are
    therefore joined only on a prefix term and a time bucket, without missing any pair.
    """
    max_seconds = max_days * 86400
    # Minimum overlap of a similar pair, as a fraction of either the smaller set or the two sets' mean size.
    min_overlap = 2 * min_similarity / (1 + min_similarity) - _EPSILON

    def explode_prefixes(overlap_ratio: float, alias: str) -> DataFrame:
        prefix = f"slice(terms, 1, int(size(terms) - ceil(size(terms) * {overlap_ratio}D) + 1))"
        return term_sets.selectExpr(
            "*", f"posexplode({prefix}) AS (place, term)"
        ).selectExpr(
            "term",
            f"floor(second / {max_seconds}) AS period",
            f"struct(size(terms) AS size, event_id, second, terms, place) AS {alias}",
        )

    smaller_sets = explode_prefixes(min_overlap, "a").withColumn(
        "period", expr("explode(sequence(period - 1, period + 1))")
    )
    return (
        skew_join(
            smaller_sets,
            explode_prefixes(min_similarity - _EPSILON, "b"),
            ["term", "period"],
        )
        .filter(
            f"(a.size, a.event_id) < (b.size, b.event_id) AND abs(a.second - b.second) <= {max_seconds}"
        )
        .filter(
            f"least(a.size - a.place, b.size - b.place) >= (a.size + b.size) / 2 * {min_overlap}D"
        )
        .withColumn("shared", array_intersect("a.terms", "b.terms"))
        # A pair can match on several terms; deduplicate by keeping the match on the first shared term.
        .filter("shared[0] = term")
        .selectExpr(
            "least(a.event_id, b.event_id) AS event_a",
            "greatest(a.event_id, b.event_id) AS event_b",
            "size(shared) / (a.size + b.size - size(shared)) AS similarity",
        )
        .filter(col("similarity") >= min_similarity)
    )
