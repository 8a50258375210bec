"""Tests for language identification on held-out documents and synthetic languages."""

import random
from statistics import fmean

import numpy as np
import pytest

from tests.building import create_df, read_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_corpus,
    with_conflicting_columns,
    create_corpus_with_ids,
)
from textwarden.llm import queries
from textwarden.llm.language_id import (
    fit_mixtures,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "ka": "ka ri to mu".split(),
    "sz": "sz cz wy rz".split(),
    "жи": "жи ло да".split(),
}


def generate_text(language: str, num_bytes: int, seed: int = 0) -> str:
    """Generate roughly ``num_bytes`` bytes of text in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    num_words = num_bytes // (3 * len(syllables[0].encode()) + 1)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, 3_000, seed))
        for language in SYLLABLES
        for seed in (1, 2)
    ]
    return train_language_model(
        create_df(spark, LABELLED_SCHEMA, [*rows, (None, "kari"), ("none", None)])
    )


def predict_language_shares(spark, model, *texts: str, **options) -> list[dict]:
    rows = (
        identify_languages(create_corpus(spark, texts), model, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert all((row.lang_pred, row.score) == tuple(row.languages[0]) for row in rows)
    return [dict(row.languages) for row in rows]


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    rows = queries.language_id(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_estimates_language_shares_over_entire_mixed_text(spark, model):
    trilingual_text = f"{generate_text('ka', 5_000)} {generate_text('sz', 3_000)}\n{generate_text('жи', 2_000).upper()}"
    long_text = f"{generate_text('ka', 1_000_000)} {generate_text('sz', 3_000_000)}"
    assert predict_language_shares(
        spark, model, "Tomu!", trilingual_text, long_text
    ) == [
        {"ka": 1.0},
        pytest.approx({"ka": 0.5, "sz": 0.3, "жи": 0.2}, abs=0.01),
        pytest.approx({"sz": 0.75, "ka": 0.25}, abs=0.01),
    ]


def test_high_penalty_suppresses_language_with_small_share(spark, model):
    text = f"{generate_text('ka', 3_000)} {generate_text('sz', 150)}"
    assert list(*predict_language_shares(spark, model, text)) == ["ka", "sz"]
    assert predict_language_shares(spark, model, text, penalty=200) == [{"ka": 1.0}]


def test_expectation_maximisation_finds_maximum_likelihood_mixture():
    likelihoods = np.random.default_rng(3).random((2, 40)) ** 4
    shares, _ = fit_mixtures(likelihoods, np.array([0, 40]), np.ones((2, 1), bool))
    best_share = max(
        np.linspace(0, 1, 1001),
        key=lambda share: np.log([share, 1 - share] @ likelihoods).sum(),
    )
    assert shares[0, 0] == pytest.approx(best_share, abs=0.005)


def test_handles_nulls_non_alphabetic_texts_duplicate_rows_and_conflicting_columns(
    spark, model
):
    non_alphabetic_rows = [(1, None), (2, ""), (2, ""), (3, "12 € 🐍 ...")]
    docs_df = with_conflicting_columns(
        create_corpus_with_ids(spark, [(None, "szwy"), *non_alphabetic_rows]),
        "score",
        "lang_pred",
    )
    result_df = identify_languages(docs_df, model).select(
        "doc_id", "lang_pred", "score"
    )
    assert_same_rows(
        result_df,
        [(None, "sz", 1.0), *((row[0], "und", 0.0) for row in non_alphabetic_rows)],
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    assert predict_language_shares(spark, tied_model, "same") == [{"a": 1.0}]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(create_corpus(spark, []), model).isEmpty()
    untrained_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(create_corpus(spark, ["text"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
