"""Build the enriched table and update it when documents or the lexicon change."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.operators.cleaning import DELIVERY_ORDER, clean_records
from textwarden.operators.dedupe import last_per_key
from textwarden.operators.joins import lookup_join
from textwarden.operators.matching import Matcher
from textwarden.schemas import ENRICHED_FIELDS, LEXICON, MATCH_FIELDS
from textwarden.scratch import materialise
from textwarden.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# Temp view name used by reports and ad-hoc SQL to query the enriched table.
ENRICHED_VIEW = "enriched_table"


def enrich(
    documents: DataFrame, matcher: Matcher, *, keep_benign: bool = True
) -> DataFrame:
    """Return one row per match, plus one per unmatched document if ``keep_benign`` is set."""
    return matcher.match(documents, keep_benign=keep_benign).select(*ENRICHED_FIELDS)


def register_enriched_view(enriched: DataFrame) -> DataFrame:
    """Register enriched rows as the ``enriched_table`` temp view and return it."""
    enriched.select(*ENRICHED_FIELDS).createOrReplaceTempView(ENRICHED_VIEW)
    return enriched.sparkSession.table(ENRICHED_VIEW)


def backfill(documents: DataFrame, matcher: Matcher, table: KeyedTable) -> DataFrame:
    """Overwrite the enriched table, including benign rows, and register it as a temp view."""
    row_count = table.copy_from(enrich(documents, matcher), scan=documents)
    log.info("%d enriched rows written to %s", row_count, table.path)
    return register_enriched_view(table.read())


def merge_matches(raw_records: DataFrame, matcher: Matcher, table: KeyedTable) -> int:
    """Upsert matches from all deliveries by id and keyword, as if applied in delivery order.

    Each match keeps the latest version that contained it, so matches removed by edits are retained.
    """
    versions = matcher.match(clean_records(raw_records)).select(
        *ENRICHED_FIELDS, *DELIVERY_ORDER
    )
    return table.upsert(last_per_key(versions, ["id", *MATCH_FIELDS], DELIVERY_ORDER))


def diff_lexicons(old_lexicon: DataFrame, new_lexicon: DataFrame) -> DataFrame:
    """Return entries present in only one lexicon, with ``change`` set to added or removed."""
    removed = old_lexicon.select(*LEXICON.names, F.lit("removed").alias("change"))
    added = new_lexicon.select(*LEXICON.names, F.lit("added").alias("change"))
    net_change = F.when(F.min("change") == F.max("change"), F.min("change"))
    diff = removed.union(added).groupBy(*LEXICON.names).agg(net_change.alias("change"))
    return diff.where(F.isnotnull("change"))


def rescan(
    table: KeyedTable, old_lexicon: DataFrame, new_lexicon: DataFrame
) -> DataFrame:
    """Incrementally apply a lexicon change to the enriched table and return the changed matches.

    Stored texts are searched for the changed entries only. Only documents that contain one
    are matched against the full new lexicon and rewritten.
    """
    changes = materialise(diff_lexicons(old_lexicon, new_lexicon))
    annotated = Matcher(changes).annotate(table.read().drop(*MATCH_FIELDS))
    affected = materialise(
        annotated.where(F.size("matches") > 0).dropDuplicates(["id"])
    )
    row_count = table.upsert(
        Matcher(new_lexicon).match(affected.drop("matches"), keep_benign=True)
    )
    log.info("the lexicon change rewrote %d rows of %s", row_count, table.path)
    changed_matches = affected.select("id", F.inline("matches"))
    return lookup_join(
        changed_matches, changes.withColumnRenamed("pattern", "keyword"), MATCH_FIELDS
    )
