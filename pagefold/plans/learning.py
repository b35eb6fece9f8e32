"""Machine learning jobs. Prediction jobs write a holdout evaluation report to their output folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pagefold.archive import Archive
from pagefold.functions.text import terms
from pagefold.learning import page_change, writing_dates
from pagefold.learning.classifier import (
    MAX_LABELS,
    FeatureClassifier,
    accuracy_report,
    is_held_out,
)
from pagefold.learning.clues import extract_fragment_features, extract_page_features
from pagefold.learning.topics import TopicSettings, compute_topic_distributions
from pagefold.operators.dating import date_distinct_texts
from pagefold.operators.replies import reply_fragments
from pagefold.plans.history import dated_fragments
from pagefold.sinks.reports import write_report
from pagefold.sinks.scratch import materialize, new_scratch_path


def learn_page_genres(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Train a genre classifier (thread, article, listing, etc.) on manual labels and classify all pages.

    ``max_labels`` limits the model size. An error is raised if the number of genres exceeds it.
    """
    archive = Archive(spark, folder)
    labelled_df = archive.table("page_labels").filter("genre IS NOT NULL")
    labels_df = labelled_df.groupBy("content").agg(
        expr("max_by(genre, label_id) AS label")
    )
    features_df = archive.pages().select(
        "content", extract_page_features(col("html")).alias("clues")
    )
    return _classify(features_df.join(labels_df, "content", "left"), output, max_labels)


def learn_fragment_types(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Train a classifier on the segmentation service's fragment types and classify all fragments.

    ``max_labels`` limits the model size. An error is raised if the number of types exceeds it.
    """
    fragments_df = reply_fragments(Archive(spark, folder).replies())
    label_col = expr("get(frag_type, 0) AS label")
    features_df = fragments_df.select(
        "content", "frag_index", label_col, extract_fragment_features().alias("clues")
    )
    return _classify(features_df, output, max_labels)


def estimate_fragment_dates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate when undated fragments were written, holding out a quarter of the dated ones for evaluation."""
    anchored_df = materialize(
        writing_dates.add_anchor_dates(dated_fragments(Archive(spark, folder))),
        "anchored",
    )
    estimates_df = materialize(writing_dates.estimate_dates(anchored_df), "estimated")
    write_report(
        spark,
        output or new_scratch_path(spark, "model"),
        writing_dates.error_report(estimates_df),
    )
    return estimates_df.drop("best_date")


def predict_page_change(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    learn_before: date = date(2011, 1, 1),
) -> DataFrame:
    """Train a page change probability model on visits before ``learn_before`` and score the remaining visits."""
    examples_df = materialize(
        page_change.build_change_examples(Archive(spark, folder).active_captures()),
        "visits",
    )
    output = output or new_scratch_path(spark, "model")
    is_training = col("captured_at") < lit(learn_before)
    model = page_change.fit_change_model(
        examples_df.filter(is_training), f"{output}/change_model"
    )
    predictions_df = page_change.predict_changes(
        model, examples_df.filter(~is_training)
    )
    write_report(
        spark,
        output,
        {"area_under_curve": page_change.area_under_curve(predictions_df)},
    )
    return predictions_df


def learn_fragment_topics(
    spark: SparkSession, folder: str, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit a topic model on the distinct texts and return topic distributions by site and month written."""
    texts_df = date_distinct_texts(
        dated_fragments(Archive(spark, folder)), "frag_text"
    ).select(
        "site",
        expr("trunc(written, 'month') AS month"),
        terms("frag_text").alias("terms"),
    )
    return compute_topic_distributions(
        materialize(texts_df, "texts"), ["site", "month"], settings
    )


def _classify(features_df: DataFrame, output: str | None, max_labels: int) -> DataFrame:
    """Train on labelled rows outside the holdout set, save the model, then reload it and score all rows."""
    spark = features_df.sparkSession
    output = output or new_scratch_path(spark, "model")
    examples_df = materialize(
        features_df.withColumn("held_out", is_held_out("content")), "clues"
    )
    FeatureClassifier.fit(
        examples_df.filter("label IS NOT NULL AND NOT held_out"), max_labels
    ).save(spark, output)
    predictions_df = FeatureClassifier.load(spark, output).predict(examples_df)
    write_report(spark, output, accuracy_report(predictions_df.filter("held_out")))
    return predictions_df
