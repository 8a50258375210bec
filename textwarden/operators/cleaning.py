"""Clean and deduplicate collected records into documents for the text table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.functions.times import parse_iso_time
from textwarden.operators.dedupe import last_per_key
from textwarden.schemas import DELIVERY, RECORD_FIELDS

# Ordering columns for deduplicating landed records; later records supersede earlier ones.
DELIVERY_ORDER = ("collected_at", "record_id")


def with_delivery(
    records: DataFrame,
    time_col: str,
    sequence_col: str,
    position_col: str | None = None,
    is_landed: bool = True,
) -> DataFrame:
    """Select the record fields and add a ``delivery`` struct for ordering across input types."""
    delivery = F.struct(
        time_col, F.lit(is_landed), sequence_col, position_col or F.lit(None)
    )
    return records.select(*RECORD_FIELDS, delivery.cast(DELIVERY).alias("delivery"))


def is_complete() -> Column:
    """Check that ``id`` and ``content`` are non-null. Empty strings count as present."""
    return F.col("id").isNotNull() & F.col("content").isNotNull()


def drop_incomplete(records: DataFrame) -> DataFrame:
    """Drop records with a null ``id`` or ``content``."""
    return records.where(is_complete())


def parse_created_at(records: DataFrame) -> DataFrame:
    """Parse ``created_at_utc`` from ISO-8601 to a timestamp; invalid values become null."""
    return records.withColumn("created_at_utc", parse_iso_time("created_at_utc"))


def clean_records(records: DataFrame) -> DataFrame:
    """Convert complete records to document versions without deduplicating."""
    return parse_created_at(drop_incomplete(records))


def latest_documents(
    records: DataFrame, order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """Return the latest complete record for each id as a document, without merging versions."""
    return parse_created_at(last_per_key(drop_incomplete(records), ["id"], order))
