"""Test that topic fitting matches Spark ML's LDA without shuffling the texts on every iteration."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF

from pagefold.learning.topic_fit import fit_topics
from pagefold.learning.topics import (
    TopicSettings,
    _build_lda_model,
    compute_topic_distributions,
)
from pagefold.sinks.scratch import get_checkpoint_folder
from tests.support import rows


def generate_texts(spark, n_texts):
    terms_expr = "transform(sequence(0, id % 23), n -> string(pmod(hash(id, n), 20) + id % 3 * 10)) AS terms"
    return spark.range(n_texts, numPartitions=3).selectExpr(
        "id % 3 AS site", terms_expr
    )


@pytest.mark.parametrize(("n_texts", "iterations", "seed"), [(200, 11, 1), (1, 1, -5)])
def test_topics_and_distributions_match_spark_lda(
    spark, monkeypatch, n_texts, iterations, seed
):
    monkeypatch.setattr("pagefold.learning.topic_fit.TERMS_PER_BLOCK", 10)
    get_checkpoint_folder(spark)
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=64)
    features_df = hashing_tf.transform(generate_texts(spark, n_texts))
    lda = LDA(
        k=3, maxIter=iterations, optimizer="em", seed=seed, docConcentration=[1.1]
    )
    reference_model = lda.fit(features_df).toLocal()
    topics = fit_topics(features_df, 64, 3, iterations, seed)
    np.testing.assert_allclose(
        topics.T, reference_model.topicsMatrix().toArray(), rtol=1e-9
    )
    models = (_build_lda_model(spark, topics), reference_model)
    distributions = (
        [
            row.topicDistribution.toArray()
            for row in model.transform(features_df).collect()
        ]
        for model in models
    )
    np.testing.assert_allclose(*distributions, rtol=1e-9)


def test_iterations_do_not_shuffle_per_text_records(spark):
    def get_shuffle_records_by_stage():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        stages = sc.statusStore().stageList(None, False, False, empty_quantiles, None)
        return {
            stage.stageId(): stage.shuffleWriteRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_before = get_shuffle_records_by_stage()
    distributions_df = compute_topic_distributions(
        generate_texts(spark, 6000), ["site"], TopicSettings(n_topics=2, iterations=3)
    )
    assert rows(distributions_df, "n_texts") == [(2000,)] * 6
    assert (
        0
        < sum(
            n_rows
            for stage_id, n_rows in get_shuffle_records_by_stage().items()
            if stage_id not in stages_before
        )
        < 1000
    )
