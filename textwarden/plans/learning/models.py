"""Train, load and apply the threat, emotion and topic models, stored in one directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from textwarden.plans.learning import classifiers
from textwarden.plans.learning.classifiers import TextClassifier
from textwarden.plans.learning.topics import TopicModel
from textwarden.sources import folders

_LABELS = ("is_threat", "emotion")


@dataclass(frozen=True)
class Models:
    """The enrichment models. A classifier is ``None`` if there were no reviews to train it on."""

    threats: TextClassifier | None
    emotions: TextClassifier | None
    topics: TopicModel

    @staticmethod
    def learn(
        documents: DataFrame, reviews: DataFrame, test_from: datetime, model_dir: str
    ) -> None:
        """Train all three models and save them to a new directory.

        Reviews at or after ``test_from`` are held out.
        """
        for label_col in _LABELS:
            labels = classifiers.split_labels(reviews, label_col, test_from)
            TextClassifier.train(documents, labels, f"{model_dir}/{label_col}")
        TopicModel.fit(documents).save(f"{model_dir}/topics")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Models:
        """Load the models saved in ``model_dir``."""
        saved_names = folders.names_in(spark, model_dir)
        text_classifiers = (
            TextClassifier.load(f"{model_dir}/{name}") if name in saved_names else None
            for name in _LABELS
        )
        return cls(*text_classifiers, TopicModel.load(spark, f"{model_dir}/topics"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``threat_score``, ``emotion`` and ``topic``, and drop ``content``."""
        scored = classifiers.score_threats(documents, self.threats)
        scored = classifiers.detect_emotions(scored, self.emotions)
        return self.topics.assign(scored).drop("content", "weights")
