"""ML enrichment jobs that run against a data directory."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from textwarden.plans.learning import classifiers
from textwarden.plans.learning.classifiers import TextClassifier
from textwarden.plans.learning.topics import TopicModel
from textwarden.sources.inputs import InputTables
from textwarden.sources.warehouse import Warehouse

# Documents last reviewed at or after this timestamp are held out for model evaluation.
TEST_FROM = datetime(2025, 2, 15, tzinfo=UTC)

_Predictor = Callable[[DataFrame, TextClassifier | None], DataFrame]


def _train_and_predict(
    inputs: InputTables, label_col: str, predict: _Predictor, test_from: datetime
) -> DataFrame:
    documents = inputs.read_spread("text_table").select("id", "content")
    labels = classifiers.split_labels(
        inputs.read("review_labels"), label_col, test_from
    )
    path = Warehouse.scratch(inputs.spark).path(f"models/{label_col}")
    classifier = TextClassifier.train(documents, labels, path)
    return classifiers.with_labels(
        predict(documents, classifier).drop("content"), labels
    )


def threat_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train on the analysts' threat labels, save the model, and score every document."""
    scores = _train_and_predict(
        InputTables(spark, data_dir), "is_threat", classifiers.score_threats, test_from
    )
    classifiers.threat_auc(scores)
    return scores.drop("label")


def emotion_detection(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train on the analysts' emotion labels, save the model, and classify every document."""
    emotions = _train_and_predict(
        InputTables(spark, data_dir), "emotion", classifiers.detect_emotions, test_from
    )
    classifiers.emotion_accuracy(emotions)
    return emotions.drop("label")


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight topics, save the model and top words, and return each document's topic weights."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    documents = inputs.read_spread("text_table")
    model = TopicModel.fit(documents)
    model.save(warehouse.path("models/topics"))
    top_words = model.leading_words(documents)
    warehouse.table("reports/topic_words", top_words.schema).replace(top_words)
    return model.assign(documents).select("id", "topic", "weights")
