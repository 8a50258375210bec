"""Queries that run the operators on a directory with ``documents``, ``labels`` and ``pages`` tables.

Each returns one row per document, page or piece, with checksums replacing long texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.llm.bpe import TOKEN_DTYPE, EncodingMethod, Tokenizer
from textwarden.llm.exact_dedup import find_exact_duplicates
from textwarden.llm.html_extraction import extract_articles
from textwarden.llm.jaccard_join import find_near_duplicates
from textwarden.llm.language_id import identify_languages, train_language_model
from textwarden.llm.packing import pack_documents, explode_pieces
from textwarden.llm.quality import train_quality_model, score_quality
from textwarden.llm.sharding import ShardTable
from textwarden.llm.substring_dedup import remove_repeated_spans_with_counts
from textwarden.operators.parallelism import repartition_if_underutilised
from textwarden.scratch import scratch_folder

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, partitioned across all cores even if it has a single row group."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_underutilised(df, df.columns[0])


def load_default_tokenizer(
    spark: SparkSession, method: EncodingMethod = "backtracking"
) -> Tokenizer:
    """Load a tokenizer from the ``VOCABULARY`` file in the ``TOKENIZER_DIR`` directory."""
    return Tokenizer(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), method
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the third held out to evaluate the quality classifier."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~_in_fold(1, 3))


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and ``ids``."""
    tokenizer = load_default_tokenizer(documents.sparkSession, "merging")
    pieces_df = explode_pieces(pack_documents(documents, tokenizer, END_OF_DOCUMENT_ID))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and identify the languages of every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    languages = F.array_join("languages.lang", ",").alias("languages")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article using the consensus container path for its host."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards in a scratch directory and return their shard assignments."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sharded_df = ShardTable(range(NUM_SHARDS)).write(
        documents, scratch_folder(spark, "shards")
    )
    return sharded_df.select(
        "doc_id", "shard", "slot", F.sha2("text", 256).alias("text_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and return the number of words removed from each document."""
    deduplicated_df = remove_repeated_spans_with_counts(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    checksum = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", checksum)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        documents, train_quality_model(documents, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    held_out = _in_fold(1, 3).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", predicted, "key_passage")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the token count and both checksums."""
    round_trip_df = load_default_tokenizer(spark).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return round_trip_df.select(
        "doc_id",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    return find_exact_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest"
    )
