"""A classifier for rows with an array of string features in the ``clues`` column.

Uses naive Bayes with feature hashing. Training is a single aggregation regardless of row count, and
because it only sums integer counts, the model does not depend on how the data is partitioned.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit

from pagefold.locations import Location

N_FEATURES = 2**14
MAX_LABELS = 1000
# Most hash buckets are empty, so the default smoothing of 1 would dominate the feature counts of rare labels.
SMOOTHING = 0.01


def is_held_out(hex_id: str) -> Column:
    """Return whether a row is in the 25% holdout set, based on the last digit of its hex ID."""
    return expr(f"coalesce(right({hex_id}, 1) IN ('0', '1', '2', '3'), false)")


@dataclass(frozen=True)
class FeatureClassifier:
    """A fitted naive Bayes model and its class labels. ``model`` is None if the training set was empty."""

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, max_labels: int = MAX_LABELS
    ) -> FeatureClassifier:
        """Train on a DataFrame with ``clues`` and ``label`` columns.

        Raises ``ValueError`` above ``max_labels`` labels, since every task needs the model (128 kB per label).
        """
        labels = sorted(
            label
            for (label,) in train_df.select("label").distinct().take(max_labels + 1)
        )
        if len(labels) > max_labels:
            raise ValueError(
                f"more than {max_labels} distinct labels: raise max_labels if they are all classes"
            )
        if not labels:
            return cls(labels, None)
        indexed_df = _hash_features(train_df).withColumn(
            "label", array_position(lit(labels), col("label")) - 1
        )
        return cls(
            labels,
            NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol="").fit(
                indexed_df
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FeatureClassifier:
        """Load a classifier written by ``save``."""
        labels = json.loads(Location(spark, f"{model_dir}/labels.json").read_text())
        return cls(
            labels, NaiveBayesModel.load(f"{model_dir}/naive_bayes") if labels else None
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier to ``model_dir``, overwriting any existing one."""
        if self.model:
            self.model.write().overwrite().save(f"{model_dir}/naive_bayes")
        Location(spark, f"{model_dir}/labels.json").write_text(json.dumps(self.labels))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``clues`` with a ``predicted`` column, which is null only if the training set was empty."""
        if not self.model:
            return df.drop("clues").withColumn("predicted", expr("string(NULL)"))
        predicted_label = get(lit(self.labels), expr("int(prediction)"))
        predictions_df = self.model.transform(_hash_features(df)).withColumn(
            "predicted", predicted_label
        )
        return predictions_df.drop("clues", "features", "prediction")


def accuracy_report(predictions_df: DataFrame) -> dict[str, Any]:
    """Compute overall and per-label accuracy on the labeled rows."""
    metrics_df = (
        predictions_df.filter("label IS NOT NULL")
        .rollup("label")
        .agg(
            expr("count(*) AS rows"), expr("avg(int(label <=> predicted)) AS accuracy")
        )
    )
    by_label = {
        label: {"rows": n_rows, "accuracy": accuracy}
        for label, n_rows, accuracy in metrics_df.collect()
    }
    return by_label.pop(None, {"rows": 0, "accuracy": None}) | {"by_label": by_label}


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="clues", outputCol="features", numFeatures=N_FEATURES, binary=True
    ).transform(df)
