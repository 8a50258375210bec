"""Document labels from analyst reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.operators.dedupe import last_per_key

_REVIEW_ORDER = ("reviewed_at", "review_id")


def latest_labels(reviews: DataFrame, label_col: str) -> DataFrame:
    """Return the latest non-null ``label_col`` value and its review time for each document id."""
    labelled = reviews.where(F.isnotnull(label_col)).select(
        "id", label_col, *_REVIEW_ORDER
    )
    return last_per_key(labelled, ["id"], _REVIEW_ORDER).drop("review_id")
