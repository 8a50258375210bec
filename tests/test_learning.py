"""Tests for ML enrichment, evaluated on held-out labels. The short inline texts are synthetic."""

import time
from collections import Counter, defaultdict
from operator import itemgetter
from statistics import fmean

import pytest

from tests.building import read_rows, table, utc
from tests.comparing import assert_same_rows
from textwarden.plans.learning import classifiers, queries
from textwarden.plans.learning.classifiers import TextClassifier
from textwarden.plans.learning.topics import TopicModel
from textwarden.streaming.queries import stream_nlp_enrich


def get_latest_reviews(folder: str, label_column: str) -> dict[str, dict]:
    reviews = sorted(
        read_rows(folder, "review_labels"), key=itemgetter("reviewed_at", "review_id")
    )
    return {
        review["id"]: review for review in reviews if review[label_column] is not None
    }


def area_under_roc(pairs: list[tuple]) -> float:
    positives, negatives = (
        [score for label, score in pairs if label is target] for target in (True, False)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def accuracy_gain_over_baseline(pairs: list[tuple]) -> float:
    majority_baseline = max(Counter(label for label, _ in pairs).values()) / len(pairs)
    return fmean(label == prediction for label, prediction in pairs) - majority_baseline


def topic_purity(documents: list[dict], topics: dict[str, int]) -> float:
    """Return the fraction of forum posts that belong to their topic's most frequent channel."""
    channel_counts = defaultdict(Counter)
    for row in documents:
        channel = (row["tags"] or [None])[0]
        if row["source"] == "forum_example" and channel not in (None, "everything"):
            channel_counts[topics[row["id"]]][channel] += 1
    majority_count = sum(max(counts.values()) for counts in channel_counts.values())
    return majority_count / sum(counts.total() for counts in channel_counts.values())


def held_out(folder: str, label_column: str, predictions_df) -> list[tuple]:
    """Assert one row per document with the expected split; return test (label, prediction) pairs."""
    reviews = get_latest_reviews(folder, label_column)
    splits = {
        doc_id: (
            "train" if reviews[doc_id]["reviewed_at"] < queries.TEST_FROM else "test"
        )
        for doc_id in reviews
    }
    ids = [row["id"] for row in read_rows(folder, "text_table")]
    rows = predictions_df.collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, splits.get(doc_id, "unlabelled")) for doc_id in ids],
    )
    return [
        (reviews[doc_id][label_column], prediction)
        for doc_id, split, prediction in rows
        if split == "test"
    ]


def create_documents_df(spark, *texts: str):
    rows = [{"id": str(i), "content": text} for i, text in enumerate(texts)]
    return table(spark, "text_table", rows)


def test_threat_classifier_meets_held_out_auc_threshold(spark, large_sample):
    pairs = held_out(
        large_sample, "is_threat", queries.threat_classifier(spark, large_sample)
    )
    assert area_under_roc(pairs) >= 0.85


def test_emotion_classifier_beats_majority_class_baseline(spark, large_sample):
    pairs = held_out(
        large_sample, "emotion", queries.emotion_detection(spark, large_sample)
    )
    assert accuracy_gain_over_baseline(pairs) >= 0.15


def test_saved_models_meet_quality_thresholds_in_streaming(spark, large_sample):
    scores = {row.id: row for row in stream_nlp_enrich(spark, large_sample).collect()}
    records = {row["record_id"]: row for row in read_rows(large_sample, "raw_records")}
    streamed = {
        row.id: records[row.record_id]
        for row in scores.values()
        if row.record_id is not None
    }
    stored = read_rows(large_sample, "text_table")
    unchanged = [
        row
        for row in stored
        if streamed.get(row["id"], row)["content"] == row["content"]
    ]

    def get_held_out_pairs(label_column: str, prediction_column: str) -> list[tuple]:
        latest_reviews = get_latest_reviews(large_sample, label_column)
        reviews = (
            latest_reviews[row["id"]]
            for row in unchanged
            if row["id"] in latest_reviews
        )
        test_reviews = (
            review for review in reviews if review["reviewed_at"] >= queries.TEST_FROM
        )
        return [
            (review[label_column], scores[review["id"]][prediction_column])
            for review in test_reviews
        ]

    assert area_under_roc(get_held_out_pairs("is_threat", "threat_score")) >= 0.85
    assert accuracy_gain_over_baseline(get_held_out_pairs("emotion", "emotion")) >= 0.15
    topics = {row.id: row.topic for row in scores.values()}
    assert (
        min(
            topic_purity(unchanged, topics),
            topic_purity(list(streamed.values()), topics),
        )
        >= 0.4
    )


def test_edge_case_document_scores_depend_only_on_content(spark, awkward):
    scores_df = queries.threat_classifier(spark, awkward)
    scores_by_content = defaultdict(set)
    assert held_out(awkward, "is_threat", scores_df)
    content_by_id = {
        row["id"]: row["content"] for row in read_rows(awkward, "text_table")
    }
    for row in scores_df.collect():
        scores_by_content[content_by_id[row.id]].add(row.threat_score)
    assert all(
        len(scores) == 1 and 0 <= min(scores) <= 1
        for scores in scores_by_content.values()
    )


@pytest.mark.parametrize(
    "emotions", [("joy", "fear"), ("joy", "joy")], ids=["two", "one label"]
)
def test_saved_classifier_predicts_only_training_labels(spark, tmp_path, emotions):
    texts = ("sun today", "dark today")
    path = str(tmp_path / "model")
    dated_labels = [(emotion, "2025-01-01") for emotion in emotions * 40] + [
        ("anger", "2025-03-01")
    ] * 200
    reviews = [
        {"review_id": i, "id": str(i), "reviewed_at": utc(day), "emotion": emotion}
        for i, (emotion, day) in enumerate(dated_labels)
    ]
    reviews = table(spark, "review_labels", reviews)
    labels_df = classifiers.split_labels(reviews, "emotion", queries.TEST_FROM)
    TextClassifier.train(create_documents_df(spark, *texts * 140), labels_df, path)
    unseen_df = create_documents_df(spark, "SUN, at last", "so dark")
    model = TextClassifier.load(path)
    predictions_df = classifiers.detect_emotions(unseen_df, model).select(
        "id", "emotion"
    )
    assert_same_rows(predictions_df, zip("01", emotions))


@pytest.mark.parametrize(
    "data, least_purity", [("sample", 0.25), ("large_sample", 0.4)]
)
def test_topics_align_with_forum_channels(spark, request, data, least_purity):
    folder = request.getfixturevalue(data)
    documents = read_rows(folder, "text_table")
    rows = queries.topic_model(spark, folder).collect()
    assert sorted(row.id for row in rows) == sorted(row["id"] for row in documents)
    for _, topic, weights in rows:
        assert len(weights) == 8 and min(weights) >= 0 and abs(sum(weights) - 1) < 1e-9
        assert topic == weights.index(max(weights))

    assert topic_purity(documents, {row.id: row.topic for row in rows}) >= least_purity


def test_saved_topic_model_scores_new_documents(spark, tmp_path):
    texts = ("sail mast harbour", "oven flour yeast")
    path = str(tmp_path / "model")
    documents_df = create_documents_df(spark, *texts * 30, *[""] * 100)
    TopicModel.fit(documents_df, topics=2).save(path)
    model = TopicModel.load(spark, path)
    rows = model.leading_words(documents_df, 3).collect()
    top_words = {row.topic: " ".join(sorted(row.words)) for row in rows}
    assignments = sorted(
        model.assign(
            create_documents_df(spark, "Mast and SAIL", "yeast, flour", "")
        ).collect()
    )
    assert [top_words[row.topic] for row in assignments[:2]] == [
        "harbour mast sail",
        "flour oven yeast",
    ]
    assert assignments[2].weights == [0.5, 0.5]


def test_topic_model_fits_on_all_rows_and_tokens(spark):
    documents_df = spark.range(140_000).selectExpr("concat('the only', id) AS content")
    assert TopicModel.fit(documents_df).counts.sum() == pytest.approx(
        2 * 140_000, abs=0.01
    )


def test_rare_word_affects_score_when_vocabulary_exceeds_bucket_count(spark, tmp_path):
    frequent_words = " ".join(f"word{i}" for i in range(300))
    documents_df = create_documents_df(
        spark, *["rare", ""] * 40, *[frequent_words] * 100
    )
    labels_df = documents_df.selectExpr(
        "id", "'train' AS split", "string(id % 2 = 0) AS label"
    )
    model = TextClassifier.train(
        documents_df, labels_df, str(tmp_path / "model"), buckets=256
    )
    scores_df = classifiers.score_threats(create_documents_df(spark, "rare", ""), model)
    rare_row, empty_row = scores_df.sort("id").collect()
    assert rare_row.threat_score > 0.55 > 0.45 > empty_row.threat_score
