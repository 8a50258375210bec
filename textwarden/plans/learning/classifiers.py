"""Threat and emotion classifiers trained on analyst reviews."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.operators.joins import prefilter_by_keys
from textwarden.operators.labels import latest_labels
from textwarden.plans.learning.features import BUCKETS, distinct_words
from textwarden.scratch import materialise

log = logging.getLogger(__name__)

# Penalty on the summed loss. The per-row penalty shrinks as the training set grows, which lets
# rarer words contribute.
_REGULARISATION_STRENGTH = 8.0
_ITERATIONS = 25


def _with_words(documents: DataFrame) -> DataFrame:
    return documents.withColumn("words", distinct_words())


def _training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    tokenised = _with_words(prefilter_by_keys(documents, labels, ["id"])).select(
        "id", "words"
    )
    # Each scan partition has few labelled rows. Rebalancing cuts the task count in every iteration.
    examples = (
        tokenised.join(labels, "id").hint("rebalance", "id").sortWithinPartitions("id")
    )
    return materialise(examples.select("words", "label"))


@dataclass(frozen=True)
class TextClassifier:
    """Elastic-net logistic regression on binary bag-of-words features of document content."""

    model: PipelineModel

    @classmethod
    def train(
        cls, documents: DataFrame, labels: DataFrame, path: str, buckets: int = BUCKETS
    ) -> TextClassifier | None:
        """Fit on the train split from ``split_labels``, and save the model to a new directory.

        Return ``None`` without saving if the train split is empty.
        """
        train_rows = _training_rows(documents, labels.where(F.col("split") == "train"))
        row_count, classes = train_rows.agg(
            F.count("*"), F.sort_array(F.collect_set("label"))
        ).first()
        if not row_count:
            log.warning("there are no train rows, so no model was written to %s", path)
            return None
        stages = [
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=buckets, binary=True
            ),
            LogisticRegression(
                labelCol="label_index",
                regParam=_REGULARISATION_STRENGTH / row_count,
                elasticNetParam=0.5,
                standardization=False,
                maxIter=_ITERATIONS,
            ),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=classes),
        ]
        label_index = (F.array_position(F.lit(classes), F.col("label")) - 1).cast(
            "double"
        )
        Pipeline(stages=stages).fit(
            train_rows.withColumn("label_index", label_index)
        ).save(path)
        log.info("a classifier trained on %d rows was saved to %s", row_count, path)
        # The fitted model references the session through its training summary, and Spark can't
        # serialise a session that has observed metrics. Reload the model to drop the summary.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        """Load a saved classifier."""
        return cls(PipelineModel.load(path))

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and ``probabilities``, a map from label to probability."""
        labels = self.model.stages[-1].getLabels()
        probabilities = F.slice(vector_to_array("probability"), 1, len(labels))
        return self.model.transform(_with_words(documents)).select(
            *documents.columns,
            "predicted",
            F.map_from_arrays(F.lit(labels), probabilities).alias("probabilities"),
        )


def split_labels(reviews: DataFrame, label_col: str, test_from: datetime) -> DataFrame:
    """Return each reviewed id with its latest ``label`` as a string and its train/test ``split``.

    Ids last reviewed at or after ``test_from`` form the test set, to mimic scoring future data.
    """
    split = F.when(F.col("reviewed_at") < F.lit(test_from), "train").otherwise("test")
    columns = "id", split.alias("split"), F.col(label_col).cast("string").alias("label")
    return materialise(latest_labels(reviews, label_col).select(*columns))


def with_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``split`` and ``label`` to predictions, and materialise them for evaluation and reuse."""
    joined = predictions.join(labels, "id", "left").fillna({"split": "unlabelled"})
    return materialise(joined.select(*labels.columns, *predictions.drop("id").columns))


def score_threats(documents: DataFrame, classifier: TextClassifier | None) -> DataFrame:
    """Add ``threat_score``, the positive class probability, or 0.5 if there is no model."""
    if classifier is None:
        return documents.withColumn("threat_score", F.lit(0.5))
    score = F.zeroifnull(F.try_element_at("probabilities", F.lit("true")))
    return classifier.classify(documents).select(
        *documents.columns, score.alias("threat_score")
    )


def detect_emotions(
    documents: DataFrame, classifier: TextClassifier | None
) -> DataFrame:
    """Add the predicted ``emotion``, or null if there is no model."""
    if classifier is None:
        return documents.withColumn("emotion", F.lit(None).cast("string"))
    emotion = F.col("predicted").alias("emotion")
    return classifier.classify(documents).select(*documents.columns, emotion)


def threat_auc(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the test set, or ``None`` if either class is missing from it."""
    binary_label = (F.col("label") == "true").cast("double")
    test_rows = scores.where(F.col("split") == "test").withColumn("label", binary_label)
    auc = None
    if test_rows.agg(F.min("label") != F.max("label")).first()[0]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="threat_score").evaluate(
            test_rows
        )
    log.info("threat classifier: area under the ROC curve on test rows is %s", auc)
    return auc


def emotion_accuracy(emotions: DataFrame) -> float | None:
    """Return the accuracy on the test set, or ``None`` if it is empty."""
    is_correct = F.col("emotion").eqNullSafe(F.col("label")).cast("int")
    accuracy = (
        emotions.where(F.col("split") == "test").agg(F.avg(is_correct)).first()[0]
    )
    log.info("emotion detection: accuracy on test rows is %s", accuracy)
    return accuracy
