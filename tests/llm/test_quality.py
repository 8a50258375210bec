"""Tests for the quality classifier. Apart from the sample data, all texts are synthetic."""

from dataclasses import astuple
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tests.building import create_df, read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_corpus,
    prose,
    with_conflicting_columns,
    create_corpus_with_ids,
)
from textwarden.llm import quality, queries
from textwarden.llm.arrays import RaggedArray
from textwarden.llm.attention import GatedAttention
from textwarden.llm.quality import (
    PASSAGE_WORDS,
    drop_low_quality,
    train_quality_model,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"


def passages(seed: int, num_passages: int, junk_at: int | None = None) -> str:
    words = prose(seed, num_passages * PASSAGE_WORDS)
    if junk_at is not None:
        junk_slice = slice(junk_at * PASSAGE_WORDS, (junk_at + 1) * PASSAGE_WORDS)
        words[junk_slice] = (f"{word.upper()}$$$" for word in words[junk_slice])
    return " ".join(words)


@pytest.fixture(scope="module")
def network(spark):
    texts = [passages(seed, 12, None if seed % 2 else seed % 12) for seed in range(120)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(seed, seed % 2) for seed in range(120)]
    )
    return train_quality_model(create_corpus(spark, texts), labels_df)


@pytest.fixture
def trained_on(monkeypatch):
    """Stub out training and record the passage count and label of each training document."""
    examples = []
    monkeypatch.setattr(
        quality, "train", lambda bags, labels: examples.extend(zip(bags.sizes, labels))
    )
    return examples


def test_predicts_held_out_labels(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    rows = queries.quality_classifier(spark, sample).collect()
    assert len(rows) == len(read_rows(sample, "documents"))
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in held_out_rows) > 0.95


def test_attention_locates_single_low_quality_passage(spark, network):
    texts = [
        passages(500, 20),
        passages(500, 20, junk_at=19),
        passages(501, 9_000, junk_at=8_999),
    ]
    clean_doc, low_quality_doc, long_doc = (
        score_quality(create_corpus(spark, texts), network).orderBy("doc_id").collect()
    )
    assert clean_doc.score > 0.9 and low_quality_doc.score < 0.1
    assert (low_quality_doc.key_passage, long_doc.key_passage) == (19, 8_999)


def test_gradients_match_finite_differences():
    rng, epsilon = np.random.default_rng(0), 1e-6
    shapes = [weight.shape for weight in astuple(GatedAttention.untrained(5, rng))]
    weights = [rng.normal(0, 0.4, shape) for shape in shapes]
    network = GatedAttention(*weights)
    labels = np.array([1, 0, 1])
    bags = RaggedArray(rng.normal(size=(8, 5)), np.array([0, 1, 4, 8]))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.judge(bags).score)).mean()

    for weight, gradient in zip(weights, network.gradients(bags, labels)):
        base_loss = compute_loss()
        direction = rng.normal(size=weight.shape)
        weight += epsilon * direction
        assert (compute_loss() - base_loss) / epsilon == pytest.approx(
            (gradient * direction).sum(), abs=1e-4
        )


def test_encoding_is_independent_of_other_texts_in_batch():
    texts = ["x x", " x", None, "  ", passages(1, 3), "x\n"]
    individual_encodings = [
        quality.encode_passages(pa.array([text], pa.string())).values for text in texts
    ]
    assert np.array_equal(
        quality.encode_passages(pa.array(texts)).values,
        np.concatenate(individual_encodings),
    )


def test_training_sample_respects_document_and_passage_limits(spark, trained_on):
    docs_df = create_corpus(spark, [passages(seed, 3) for seed in range(20)])
    labels_df = create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(100)])
    train_quality_model(docs_df, labels_df, max_documents=6)
    train_quality_model(docs_df, labels_df, max_passages=14)
    assert trained_on == [(3, 1)] * (6 + 4)


def test_handles_null_unknown_and_conflicting_labels(spark, trained_on):
    docs_df = create_corpus_with_ids(
        spark, [(None, "a"), (1, "a"), (1, "a"), (2, "b"), (3, "c")]
    )
    labels = [(None, 1), (1, 1), (1, 0), (2, None), (3, 7), (9, 1)]
    train_quality_model(
        with_conflicting_columns(docs_df, "quality", "draw"),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert trained_on == [(1, 0)]


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, network):
    docs_df = with_conflicting_columns(
        create_corpus_with_ids(spark, [(None, ""), (1, None), (1, None)]), "score"
    )
    (score,) = {row.score for row in score_quality(docs_df, network).collect()}
    assert 0 <= score <= 1
    assert_same_rows(drop_low_quality(docs_df, network, min_score=score), docs_df)


def test_handles_empty_input_and_empty_training_set(spark, network):
    assert score_quality(create_corpus(spark, []), network).isEmpty()
    untrained_model = train_quality_model(
        create_corpus(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        score_quality(create_corpus(spark, ["text"]), untrained_model).first().score
        == 0.5
    )
