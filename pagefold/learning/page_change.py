"""Predict whether a URL will have changed by its next visit, using only its visit history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pagefold.functions.dates import hours_since_epoch
from pagefold.functions.urls import is_forum_url, is_front_page
from pagefold.operators.skew import RunningAggregate, SlicedWindow

# The *_before columns exclude the visit being predicted, to avoid label leakage.
_FEATURES = (
    "log1p(gap)",
    "log1p(age)",
    "log1p(quiet)",
    "log1p(revisits_before)",
    "log((changes_before + 0.5D) / (revisits_before - changes_before + 0.5D))",
    "log((changes_before + 0.5D) / (age + 30) * (gap + 0.01D))",
    "double(revisits_before = 0)",
    "double(is_front_page)",
    "double(is_forum)",
    "double(contains(url, '?'))",
    r"double(url RLIKE r'(?i)\.(?:css|js|gif|png|jpe?g|ico|pdf)(?:[?#]|$)')",
)


def build_change_examples(captures: DataFrame) -> DataFrame:
    """Return one example per revisit of a URL, with the ``changed`` label and point-in-time ``features``."""
    visits = captures.groupBy("captured_at", "url").agg(expr("min(content) AS content"))
    url_window = SlicedWindow(
        ["url"], ["captured_at"], hours_since_epoch("captured_at")
    )
    revisits = (
        url_window.with_previous(visits, "captured_at", "content")
        .filter("previous IS NOT NULL")
        .withColumn("changed", expr("content != previous.content"))
        .selectExpr(
            "url", "captured_at", "previous.captured_at AS previous_at", "changed"
        )
    )
    history = url_window.with_running(
        revisits,
        first_at=RunningAggregate(F.min, "previous_at"),
        revisits_before=RunningAggregate(F.sum, lit(1), "before"),
        changes_before=RunningAggregate(F.sum, expr("int(changed)"), "before"),
        changed_at=RunningAggregate(
            F.max, expr("IF(changed, captured_at, NULL)"), "before"
        ),
    ).fillna(0)
    feature_inputs = history.withColumns(
        {
            "gap": expr(_days_between_sql("previous_at", "captured_at")),
            "age": expr(_days_between_sql("first_at", "previous_at")),
            "quiet": expr(
                _days_between_sql("coalesce(changed_at, first_at)", "previous_at")
            ),
            "is_front_page": is_front_page(col("url")),
            "is_forum": is_forum_url(col("url")),
        }
    )
    return feature_inputs.selectExpr(
        "url", "captured_at", "changed", f"array({', '.join(_FEATURES)}) AS features"
    )


def fit_change_model(examples: DataFrame, path: str) -> LogisticRegressionModel | None:
    """Fit, save and reload a logistic regression that predicts ``changed``. Return None if there are no examples."""
    if examples.isEmpty():
        return None
    train_df = examples.select(
        array_to_vector(col("features")).alias("features"),
        expr("double(changed) AS label"),
    )
    model = LogisticRegression(
        maxIter=30, tol=1e-3, regParam=1e-3, family="binomial"
    ).fit(train_df)
    model.write().overwrite().save(path)
    return LogisticRegressionModel.load(path)


def predict_changes(
    model: LogisticRegressionModel | None, examples: DataFrame
) -> DataFrame:
    """Replace ``features`` with the predicted change ``probability``, or 0.5 if ``model`` is None."""
    if model is None:
        return examples.drop("features").withColumn("probability", lit(0.5))
    scored = model.transform(
        examples.withColumn("features", array_to_vector(col("features")))
    )
    return scored.select(
        "url",
        "captured_at",
        "changed",
        vector_to_array(col("probability"))[1].alias("probability"),
    )


def area_under_curve(predictions: DataFrame) -> float | None:
    """Return the ROC AUC, or None unless both changed and unchanged visits are present."""
    counts = predictions.groupBy(lit(True).alias("all"), "probability").agg(
        expr("double(count_if(changed)) AS n_changed"),
        expr("double(count_if(NOT changed)) AS n_same"),
    )
    ranked = SlicedWindow(["all"], ["probability"]).with_running(
        counts, same_so_far=RunningAggregate(F.sum, "n_same")
    )
    u_statistic = "sum(n_changed * (same_so_far - n_same / 2))"
    return ranked.selectExpr(
        f"try_divide({u_statistic}, sum(n_changed) * sum(n_same))"
    ).first()[0]


def _days_between_sql(start: str, end: str) -> str:
    return f"(unix_seconds({end}) - unix_seconds({start})) / 86400"
