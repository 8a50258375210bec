"""Build training sequences from raw documents: quality filtering, three dedup stages and packing.

Every stage takes the session, the previous stage's output and the data folder. All but the last
preserve their input columns. See each stage's operator for how it handles null, empty and very
long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.llm.corpus import stored, select_columns_like
from textwarden.llm.exact_dedup import drop_exact_duplicates
from textwarden.llm.jaccard_join import drop_near_duplicates
from textwarden.llm.quality import drop_low_quality, train_quality_model
from textwarden.llm.queries import build_packed_pieces, read_table, read_training_labels
from textwarden.llm.substring_dedup import remove_repeated_spans


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the folder's labels; a no-op without labels."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of 20-word spans after their first occurrence and recompute ``n_chars``.

    No document is dropped, even if its text becomes empty.
    """
    deduped_df = remove_repeated_spans(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    return select_columns_like(deduped_df, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents; return each piece with its token ids and sequence position."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("jaccard_join", dedup_near),
    ("substring_dedup", dedup_substrings),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
