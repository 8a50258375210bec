"""Keyword reports for lexicon maintainers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textwarden.functions.text import words
from textwarden.operators.joins import prefilter_by_keys
from textwarden.operators.labels import latest_labels
from textwarden.operators.matching import Matcher, distinct_keywords
from textwarden.scratch import materialise


def coverage(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the documents each keyword flags, in total and exclusively; unused keywords get 0."""
    keyword_stats = (
        Matcher(lexicon)
        .with_keywords(documents)
        .withColumn("keyword", F.explode("keywords"))
        .groupBy("keyword")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("keywords") == 1).alias("sole_documents"),
            F.count_distinct("source").alias("sources"),
            F.max("created_at_utc").alias("last_seen"),
        )
    )
    return distinct_keywords(lexicon).join(keyword_stats, "keyword", "left").fillna(0)


def cooccurrence(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute the shared document count and Jaccard index for each co-occurring keyword pair.

    Documents are pre-aggregated by keyword list, so pairs are generated once per distinct list,
    and only for keywords that co-occur. Window partitions are bounded by the lexicon size.
    """
    flagged = matcher.with_keywords(documents).where(F.size("keywords") > 0)
    keyword_list_counts = flagged.groupBy("keywords").count()
    # Include self-pairs to get each keyword's document count in the same pass.
    paired_keywords = F.slice("keywords", F.col("index") + 1, F.size("keywords"))
    pairs = (
        keyword_list_counts.select(
            "*", F.posexplode("keywords").alias("index", "keyword_a")
        )
        .withColumn("keyword_b", F.explode(paired_keywords))
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("count").alias("together"))
    )
    union_size = F.col("documents_a") + F.col("documents_b") - F.col("together")
    return (
        pairs.withColumn(
            "documents_a", F.max("together").over(Window.partitionBy("keyword_a"))
        )
        .withColumn(
            "documents_b", F.max("together").over(Window.partitionBy("keyword_b"))
        )
        .where(F.col("keyword_a") != F.col("keyword_b"))
        .withColumn("jaccard", F.col("together") / union_size)
    )


def _reviewed_documents(
    documents: DataFrame, matcher: Matcher, reviews: DataFrame
) -> DataFrame:
    """Join documents to their latest review label, replacing ``content`` with ``keywords``."""
    matched = matcher.with_keywords(prefilter_by_keys(documents, reviews, ["id"])).drop(
        "content"
    )
    return matched.join(latest_labels(reviews, "is_threat"), "id")


def precision_and_recall(
    documents: DataFrame, lexicon: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each keyword's precision and recall against the latest review labels."""
    # Also count each document under a null keyword to get the total number of positive labels.
    keyword = F.explode(F.array_append("keywords", F.lit(None).cast("string")))
    counts = materialise(
        _reviewed_documents(documents, Matcher(lexicon), reviews)
        .withColumn("keyword", keyword)
        .groupBy("keyword")
        .agg(F.count("*").alias("reviewed"), F.count_if("is_threat").alias("confirmed"))
    )
    total_positives = counts.where(F.isnull("keyword")).select("confirmed").scalar()
    return (
        distinct_keywords(lexicon)
        .join(counts, "keyword", "left")
        .fillna(0)
        .withColumn("keyword_precision", F.try_divide("confirmed", "reviewed"))
        .withColumn("keyword_recall", F.try_divide("confirmed", total_positives))
    )


def find_false_negatives(
    documents: DataFrame, matcher: Matcher, reviews: DataFrame
) -> DataFrame:
    """Return documents that match no keyword but whose latest review labels them as threats."""
    unflagged = _reviewed_documents(documents, matcher, reviews).where(
        F.size("keywords") == 0
    )
    return unflagged.where("is_threat").select(
        "id", "source", "author", "title", "reviewed_at"
    )


def suggest_keywords(
    documents: DataFrame, lexicon: DataFrame, top_n: int = 100, min_flagged: int = 5
) -> DataFrame:
    """Return the ``top_n`` words by frequency in flagged documents relative to benign ones.

    Excludes words that appear in an existing pattern or are already matched by one.
    """
    matcher = Matcher(lexicon)
    word_counts = (
        matcher.flag(documents)
        .select("flagged", F.explode(F.array_distinct(words("content"))).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("flagged").alias("flagged_documents"),
            F.count_if(~F.col("flagged")).alias("benign_documents"),
        )
        .where(F.col("flagged_documents") >= min_flagged)
    )
    lexicon_words = lexicon.select(F.explode(words("pattern")).alias("word"))
    candidates = matcher.flag(
        word_counts.join(lexicon_words, "word", "left_anti"), "word"
    ).where(~F.col("flagged"))
    score = (F.col("flagged_documents") + 1) / (F.col("benign_documents") + 1)
    order = [F.desc("score"), F.asc("word")]
    top_words = (
        candidates.drop("flagged")
        .withColumn("score", score)
        .orderBy(*order)
        .limit(top_n)
    )
    return top_words.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )
