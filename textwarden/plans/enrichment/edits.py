"""Detect keywords added or removed between document versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.operators.cleaning import DELIVERY_ORDER, drop_incomplete
from textwarden.operators.joins import prefilter_by_keys
from textwarden.operators.matching import Matcher
from textwarden.operators.sequences import RangePartitionedWindow


def _tag_with_change(keywords: Column, change_type: str) -> Column:
    return F.transform(
        keywords,
        lambda keyword: F.struct(
            keyword.alias("keyword"), F.lit(change_type).alias("change")
        ),
    )


def keyword_edits(
    stored: DataFrame, raw_records: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the keywords that each delivery added or removed relative to the previous version.

    A document's first known version is not an edit. Only keyword arrays are shuffled, never text.
    """
    baseline = prefilter_by_keys(stored, raw_records, ["id"])
    # Stored rows have a null delivery time, so they sort before deliveries with the same id.
    versions = (
        drop_incomplete(raw_records)
        .select("id", "content", *DELIVERY_ORDER)
        .unionByName(baseline.select("id", "content"), allowMissingColumns=True)
    )
    window = RangePartitionedWindow.of(
        matcher.with_keywords(versions).drop("content"), ["id"], DELIVERY_ORDER
    )
    changes = F.concat(
        _tag_with_change(F.array_except("keywords", "before"), "added"),
        _tag_with_change(F.array_except("before", "keywords"), "removed"),
    )
    lagged = window.with_previous("before", F.col("keywords")).rows
    return lagged.select("record_id", "id", "collected_at", F.inline(changes))
