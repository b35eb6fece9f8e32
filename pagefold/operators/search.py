"""Full-text search over the current search documents, without a search server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    log,
    posexplode,
)

from pagefold.functions.binding import with_column_once
from pagefold.functions.text import terms
from pagefold.operators.skew import skew_join, top_per_group
from pagefold.sinks.scratch import materialize

# Standard BM25 parameters: term frequency saturation (K1) and document length normalisation (B).
K1 = 1.2
B = 0.75

# This many terms cover most of any text, and their counts take only a few megabytes.
NUM_COMMON_TERMS = 2**17


def postings(documents: DataFrame) -> DataFrame:
    """Return one row per term and document ``id``, with the term's ``positions`` and term frequency ``tf``."""
    return (
        documents.select("id", posexplode(terms("frag_text")).alias("position", "term"))
        .groupBy("id", "term")
        .agg(expr("sort_array(collect_list(position)) AS positions"))
        .selectExpr("term", "id", "positions", "size(positions) AS tf")
    )


def with_document_frequency(postings: DataFrame, n_common: int = 0) -> DataFrame:
    """Add the document frequency ``df``, the number of postings with the same term.

    Counts for the ``n_common`` most frequent terms are broadcast, so only the remaining postings need a
    shuffle join. This reads ``postings`` three times, so it is intended for materialized input.
    """
    counts = postings.groupBy("term").agg(expr("count(*) AS df"))
    if not n_common:
        return skew_join(postings, counts, "term")
    counts = materialize(counts, "term-counts")
    common_counts = broadcast(counts.orderBy(desc("df"), "term").limit(n_common))
    rare_postings = skew_join(
        postings.join(common_counts, "term", "left_anti"), counts, "term"
    )
    return postings.join(common_counts, "term").unionByName(rare_postings)


def tokenize_distinct_texts(documents: DataFrame) -> DataFrame:
    """Return ``terms`` and ``length`` for each distinct text that has terms, keyed by its smallest document id."""
    deduplicated = documents.groupBy("frag_text").agg(
        expr("min(struct(id, page_url)) AS first")
    )
    tokenized = with_column_once(deduplicated, "terms", terms("frag_text"))
    return tokenized.selectExpr("first.*", "terms", "size(terms) AS length").filter(
        "length > 0"
    )


def find_top_matches(
    texts: DataFrame, topics: DataFrame, max_per_topic: int
) -> DataFrame:
    """Return the top texts by BM25 ``score`` for each topic's ``phrase``. ``texts`` is read more than once."""
    n_texts, mean_length = texts.agg(count("*"), avg("length")).first()
    query_terms = topics.select(
        "topic_id", explode(array_distinct(terms("phrase"))).alias("term")
    )
    occurrences = texts.select("id", "length", explode("terms").alias("term"))
    hits = (
        skew_join(occurrences, query_terms, "term", "left_semi")
        .groupBy("id", "length", "term")
        .agg(expr("count(*) AS tf"))
    )
    scores = (
        skew_join(with_document_frequency(hits), query_terms, "term")
        .groupBy("topic_id", "id")
        .agg(F.sum(_bm25_term_score(n_texts, mean_length or 1.0)).alias("score"))
    )
    # Round to six decimals so that floating-point summation order cannot affect tie-breaking.
    top_matches = top_per_group(
        scores, ["topic_id"], [F.round("score", 6).desc(), "id"], max_per_topic
    )
    return top_matches.join(texts.select("id", "page_url"), "id").select(
        "topic_id", "place", "id", "page_url", "score"
    )


def _bm25_term_score(n_texts: int, mean_length: float) -> Column:
    tf, df = col("tf"), col("df")
    idf = log(1 + (n_texts - df + 0.5) / (df + 0.5))
    return idf * (K1 + 1) * tf / (tf + K1 * (1 - B + B * col("length") / mean_length))
