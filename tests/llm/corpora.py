"""Helpers for testing with small synthetic corpora."""

import os
import random

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_matches_sql
from textwarden.llm.queries import VOCABULARY

DOCUMENT_SCHEMA = "doc_id long, text string"


def create_corpus(spark: SparkSession, texts) -> DataFrame:
    """Create a corpus with sequential ids from 0, shuffled across three partitions."""
    return create_corpus_with_ids(spark, list(enumerate(texts)))


def create_corpus_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in column_names})


def prose(seed: int, num_words: int) -> list[str]:
    """Generate random words where every fourth is ``the``, the only word shared across seeds."""
    rng = random.Random(seed)
    return [
        (
            "the"
            if i % 4 == 0
            else "".join(rng.choices("abcdefghij", k=rng.randint(6, 12)))
        )
        for i in range(num_words)
    ]


def split(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def components(sets: dict, threshold_pct: int) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard."""
    labels = {key: key for key in sets}
    for key_a, key_b in find_similar_pairs(sets, threshold_pct):
        low, high = sorted((labels[key_a], labels[key_b]))
        labels = {key: low if label == high else label for key, label in labels.items()}
    return labels


def find_similar_pairs(sets: dict, threshold_pct: int) -> list[tuple]:
    return [
        (key_a, key_b)
        for key_a, a in sets.items()
        for key_b, b in sets.items()
        if key_a > key_b and a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def load_reference_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def assert_matches_documents_sql(df: DataFrame, query: str, folder: str) -> None:
    assert assert_matches_sql(df, query, folder, ["documents"])
