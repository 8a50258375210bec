"""Topic modelling of the collected texts with latent Dirichlet allocation (LDA).

The model is fitted by expectation-maximisation, as in Asuncion et al., "On Smoothing and Inference
for Topic Models" (2009). Spark's built-in online optimiser is not used, because it samples
documents randomly even when configured to use the full corpus.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.functions.evaluation import evaluate_once
from textwarden.plans.learning.features import BUCKETS, distinct_words
from textwarden.scratch import interim

log = logging.getLogger(__name__)

TOPICS = 8

_PASSES, _STEPS_PER_DOCUMENT = 10, 8
# Prior pseudo-counts for each topic in a document and each observed bucket in a topic.
_TOPIC_PRIOR, _WORD_PRIOR = 0.1, 0.5
_INFERENCE_BATCH_SIZE = 1_000
_CELL_SCHEMA = "topic long, bucket long, count double"


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def _infer(
    documents: pa.ListArray, probabilities: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's document-topic weights, word buckets and per-word responsibilities."""
    for start in range(0, len(documents), _INFERENCE_BATCH_SIZE):
        batch = documents.slice(start, _INFERENCE_BATCH_SIZE)
        buckets = batch.flatten().to_numpy()
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        offsets = (lengths.cumsum() - lengths)[lengths > 0]
        likelihoods = probabilities.take(buckets, axis=1)
        weights = np.ones((len(probabilities), len(batch)))
        for _ in range(_STEPS_PER_DOCUMENT):
            responsibilities = likelihoods * weights.repeat(lengths, axis=1)
            responsibilities /= responsibilities.sum(axis=0)
            weights[:, lengths > 0] = (
                np.add.reduceat(responsibilities, offsets, axis=1) + _TOPIC_PRIOR
            )
        yield weights / weights.sum(axis=0), buckets, responsibilities


def _to_cells(counts: np.ndarray) -> dict[str, np.ndarray]:
    topic, bucket = map(np.ascontiguousarray, counts.nonzero())
    return {"topic": topic, "bucket": bucket, "count": counts[topic, bucket]}


def _from_cells(cells: DataFrame, topics: int) -> np.ndarray:
    counts, (topic, bucket, count) = (
        np.zeros((topics, BUCKETS)),
        cells.toArrow().columns,
    )
    counts[topic.to_numpy(), bucket.to_numpy()] = count.to_numpy()
    return counts


def _expected_counts(corpus: DataFrame, probabilities: np.ndarray) -> np.ndarray:
    """Run one E-step over the corpus, summing expected counts within and then across partitions."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(probabilities.shape)
        for batch in batches:
            for _, buckets, responsibilities in _infer(batch["buckets"], probabilities):
                counts += [
                    np.bincount(buckets, weights, BUCKETS)
                    for weights in responsibilities
                ]
        yield pa.record_batch(_to_cells(counts))

    cells = (
        corpus.mapInArrow(count_partition, _CELL_SCHEMA)
        .groupBy("topic", "bucket")
        .sum("count")
    )
    return _from_cells(cells, len(probabilities))


@dataclass(frozen=True)
class TopicModel:
    """An LDA model, stored as expected word counts per topic and hash bucket."""

    spark: SparkSession
    counts: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, topics: int = TOPICS, seed: int = 1
    ) -> TopicModel:
        """Fit the model on ``content``. Each iteration scans the full corpus."""
        spark = documents.sparkSession
        buckets = F.transform(distinct_words(), _bucket)
        probabilities = np.random.default_rng(seed).gamma(20, size=(topics, BUCKETS))
        with interim(spark) as store:
            corpus = store(documents.select(buckets.alias("buckets")))
            for _ in range(_PASSES):
                model = cls(spark, _expected_counts(corpus, probabilities))
                probabilities = model.probabilities
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a saved topic model."""
        rows = spark.read.parquet(path).toArrow().sort_by("topic")
        return cls(spark, np.stack(rows["counts"].to_numpy()))

    def save(self, path: str) -> None:
        """Write the model with one row per topic. ``path`` must not already exist."""
        rows = pa.table({"topic": range(len(self.counts)), "counts": list(self.counts)})
        self.spark.createDataFrame(rows).write.parquet(path)
        log.info("the topic model was saved to %s", path)

    @property
    def probabilities(self) -> np.ndarray:
        """Smoothed bucket probabilities per topic. Unseen buckets weight all topics equally."""
        is_observed = self.counts.any(axis=0)
        smoothed = (self.counts + _WORD_PRIOR) * is_observed
        totals = smoothed.sum(axis=1, keepdims=True)
        return np.divide(
            smoothed, totals, out=np.ones_like(smoothed), where=is_observed
        )

    def leading_words(self, documents: DataFrame, top_n: int = 15) -> DataFrame:
        """Return the top ``words`` per ``topic``, weighted by probability above the all-topic mean.

        Each bucket is represented by its word with the highest document frequency in ``documents``.
        """
        scores = self.probabilities - self.probabilities.mean(axis=0)
        np.put_along_axis(scores, np.argsort(-scores)[:, top_n:], 0, axis=1)
        top_buckets = self.spark.createDataFrame(
            pa.table(_to_cells(scores.clip(min=0)))
        )
        words = documents.select(F.explode(distinct_words()).alias("word"))
        top_words = (
            words.withColumn("bucket", _bucket(F.col("word")))
            .join(
                F.broadcast(top_buckets.withColumnRenamed("count", "weight")), "bucket"
            )
            .groupBy("topic", "bucket", "weight")
            .agg(F.mode("word", deterministic=True).alias("word"))
        )
        ranked = F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False)
        columns = ranked["word"].alias("words"), ranked["weight"].alias("weights")
        return top_words.groupBy("topic").agg(*columns)

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add the dominant ``topic`` and all topic ``weights`` (uniform if no word is known)."""
        probabilities = self.probabilities

        @F.arrow_udf("array<double>")
        def infer_weights(buckets: pa.Array) -> pa.Array:
            rows = [
                row
                for weights, _, _ in _infer(buckets, probabilities)
                for row in weights.T
            ]
            return pa.array(rows, pa.list_(pa.float64()))

        inferred = documents.select(
            "*",
            evaluate_once(mix=infer_weights(F.transform(distinct_words(), _bucket))),
        )
        topic = F.array_position("mix", F.array_max("mix")).cast("int") - 1
        topic_weights = F.col("mix").alias("weights")
        return inferred.select(*documents.columns, topic.alias("topic"), topic_weights)
