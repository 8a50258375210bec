"""Text feature extraction shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from textwarden.functions.text import words

# Number of feature hashing buckets. Hashing fixes the model size without truncating the vocabulary.
BUCKETS = 2**16


def distinct_words() -> Column:
    """Return the words in ``content``, deduplicated so a few very long texts don't dominate."""
    return F.array_distinct(words("content"))
