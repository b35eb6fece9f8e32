"""Topic modelling of the archive's documents with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from pagefold.learning.topic_fit import CONCENTRATION, fit_topics
from pagefold.sinks.scratch import materialize_counted

TERMS_PER_TOPIC = 8
# Gamma shape used to initialise document-topic inference; matches the value in every model fitted by Spark.
_GAMMA_SHAPE = 100.0


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters, including the number of topics and iterations over the corpus.

    Terms are hashed into ``n_features`` buckets. This bounds the model size, since every task needs a full copy.
    """

    n_topics: int = 10
    iterations: int = 20
    n_features: int = 2**18
    seed: int = 1


def compute_topic_distributions(
    texts: DataFrame, group_cols: list[str], settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit LDA on the ``terms`` of all documents and return each group's topic distribution.

    The result has one row per group and topic, with the topic's ``top_terms``, the group's number of non-empty
    documents (``n_texts``) and the topic's mean ``share`` in those documents. Shares sum to 1 within a group.
    """
    hashed = texts.filter("size(terms) > 0").selectExpr(
        *group_cols, "transform(terms, term -> xxhash64(term)) AS hashes"
    )
    hashing_tf = HashingTF(
        inputCol="hashes", outputCol="features", numFeatures=settings.n_features
    )
    vectors, n_texts = materialize_counted(
        hashing_tf.transform(hashed).drop("hashes"), "term-counts"
    )
    if not n_texts:
        return texts.selectExpr(
            *group_cols,
            "0 AS topic",
            "terms AS top_terms",
            "0L AS n_texts",
            "0D AS share",
        ).limit(0)
    topics = fit_topics(
        vectors,
        settings.n_features,
        settings.n_topics,
        settings.iterations,
        settings.seed,
    )
    model = _build_lda_model(texts.sparkSession, topics)
    doc_topics = model.transform(vectors).select(
        *group_cols,
        posexplode(vector_to_array(col("topicDistribution"))).alias("topic", "share"),
    )
    top_terms = array(*map(lit, _top_terms(topics, texts)))
    return doc_topics.groupBy(*group_cols, "topic").agg(
        get(top_terms, "topic").alias("top_terms"),
        expr("count(*) AS n_texts"),
        expr("avg(share) AS share"),
    )


def _build_lda_model(spark: SparkSession, topics: np.ndarray) -> LocalLDAModel:
    """Wrap the topic matrix in a ``LocalLDAModel`` for inference. The constructor is only available on the JVM."""
    sc, (n_topics, n_features) = spark.sparkContext, topics.shape
    spark_package = sc._jvm.org.apache.spark
    matrix = _py2java(sc, DenseMatrix(n_features, n_topics, topics.ravel()))
    prior = _py2java(sc, DenseVector([CONCENTRATION] * n_topics))
    mllib_model = spark_package.mllib.clustering.LocalLDAModel(
        matrix, prior, CONCENTRATION, _GAMMA_SHAPE
    )
    ml_model = spark_package.ml.clustering.LocalLDAModel(
        "topics", n_features, mllib_model, spark._jsparkSession
    )
    return LocalLDAModel(ml_model.set(ml_model.k(), n_topics))


def _top_terms(counts: np.ndarray, texts: DataFrame) -> list[list[str]]:
    """Return the most frequent term in each of a topic's most distinctive hash buckets. Shared stop words rank low."""
    active = np.flatnonzero(counts.sum(0))
    topic_probs = counts[:, active] / counts.sum(1, keepdims=True)
    corpus_probs = counts[:, active].sum(0) / counts.sum()
    top_buckets = active[
        (-topic_probs * np.log(topic_probs / corpus_probs + 1e-12)).argsort(1)[
            :, :TERMS_PER_TOPIC
        ]
    ]
    terms = texts.select(explode("terms").alias("term"))
    hashed_terms = terms.withColumn(
        "slot", pmod(F.hash(xxhash64("term")), counts.shape[1])
    )
    term_counts = (
        hashed_terms.filter(col("slot").isin(top_buckets.ravel().tolist()))
        .groupBy("slot", "term")
        .count()
    )
    bucket_to_term = dict(
        term_counts.groupBy("slot").agg(expr("max(struct(count, term)).term")).collect()
    )
    return [
        [bucket_to_term[bucket] for bucket in topic_buckets]
        for topic_buckets in top_buckets.tolist()
    ]
