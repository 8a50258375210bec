"""Load the lexicon configuration file into the lexicon table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.functions.text import is_empty
from textwarden.operators.matching import Matcher
from textwarden.schemas import SEVERITIES
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.lexicon_files import explode_lexicon_entries, parse_revisions

log = logging.getLogger(__name__)


def audit_revisions(revisions: DataFrame) -> DataFrame:
    """Report whether each revision is parseable and how many of its entries need manual review.

    Entries without a pattern are ``rejected``. Among ``accepted`` entries, ``repeated`` counts
    duplicates and ``unknown_severity`` counts those without a recognised severity.
    """
    entries = F.coalesce("entries", F.array())
    accepted = F.filter(entries, lambda entry: ~is_empty(entry["pattern"]))
    with_known_severity = F.filter(
        accepted, lambda entry: entry["severity"].isin(*SEVERITIES)
    )
    return parse_revisions(revisions).select(
        "revision",
        "saved_at",
        F.isnotnull("entries").alias("readable"),
        F.size(accepted).alias("accepted"),
        (F.size(entries) - F.size(accepted)).alias("rejected"),
        (F.size(accepted) - F.size(F.array_distinct(accepted))).alias("repeated"),
        (F.size(accepted) - F.size(with_known_severity)).alias("unknown_severity"),
    )


def reload_lexicon(
    revisions: DataFrame, table: KeyedTable, loaded_until: datetime | None = None
) -> int | None:
    """Overwrite the table with the latest parseable revision and return its revision number.

    Returns ``None`` and leaves the table unchanged if no revision is parseable, or if the latest
    parseable one was saved before ``loaded_until``, the table's high-water mark.
    """
    is_readable = F.col("readable")
    revision = F.col("revision")
    is_new = F.col("saved_at") >= loaded_until if loaded_until else F.lit(True)
    summary = (
        audit_revisions(revisions)
        .agg(
            F.max(F.when(is_readable, F.struct("revision", is_new, "rejected"))).alias(
                "newest"
            ),
            F.count_if(~is_readable).alias("unreadable"),
            F.max(F.when(~is_readable, revision)).alias("last_unreadable"),
        )
        .first()
    )
    if summary.unreadable:
        log.warning(
            "%d lexicon revisions are unreadable; the newest of them is %d",
            summary.unreadable,
            summary.last_unreadable,
        )
    if summary.newest is None:
        log.warning("no lexicon revision is readable; %s is unchanged", table.path)
        return None
    latest_revision, needs_loading, rejected_count = summary.newest
    if not needs_loading:
        log.info(
            "lexicon revision %d is still the newest; %s is unchanged",
            latest_revision,
            table.path,
        )
        return None
    entry_count = table.replace(
        explode_lexicon_entries(
            parse_revisions(revisions.where(revision == latest_revision))
        )
    )
    log.info(
        "lexicon revision %d: %d entries loaded, %d rejected",
        latest_revision,
        entry_count,
        rejected_count,
    )
    return latest_revision


class ActiveLexicon:
    """Caches a lexicon table's matcher and row count until a reload changes the table."""

    def __init__(self, revisions: DataFrame, table: KeyedTable):
        self._revisions, self._table = revisions, table
        self._loaded_until: datetime | None = None
        self._matcher: Matcher | None = None
        self._rows = 0

    def reload(self, until: datetime) -> int:
        """Reload from the revisions saved before ``until`` and return the table's row count."""
        eligible_revisions = self._revisions.where(F.col("saved_at") < until)
        loaded_revision = reload_lexicon(
            eligible_revisions, self._table, self._loaded_until
        )
        if loaded_revision is not None or self._loaded_until is None:
            self._rows, self._matcher = self._table.read().count(), None
        self._loaded_until = until
        return self._rows

    def matcher(self) -> Matcher:
        """Return a cached matcher for the table as of the last reload."""
        if self._matcher is None:
            self._matcher = Matcher(self._table.read())
        return self._matcher
