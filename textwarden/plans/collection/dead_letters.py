"""Dead-letter storage for items rejected by the collectors, for inspection and replay."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.collectors import api, blog
from textwarden.collectors.rules import (
    DEFAULT_SETTINGS,
    CollectorSettings,
    filter_successful_fetches,
)
from textwarden.operators.dedupe import last_per_key
from textwarden.operators.joins import lookup_join, prefilter_by_keys
from textwarden.plans.collection.jobs import COLLECTORS
from textwarden.schemas import BOOLEAN, DOCUMENT, INT, LONG, STRING, TIMESTAMP, struct
from textwarden.scratch import materialise
from textwarden.sources.inputs import InputTables
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DEAD_LETTER_SCHEMA = struct(
    struct(
        fetch_id=LONG,
        item_position=INT,
        fetched_at=TIMESTAMP,
        reason=STRING,
        payload=STRING,
    ),
    DOCUMENT,
    awaits_page=BOOLEAN,
    page_fetch_id=LONG,
)
_EXTRA_FIELDS = {"forum": {"channel": STRING, "post_id": STRING}}
# Collectors that fetch a separate page for each article.
_USABLE_PAGES = {"api": api.usable_pages, "blog": blog.usable_pages}


@dataclass(frozen=True)
class DeadLetterStore:
    """Stores rejected items and unparseable listings in one table per collector.

    Each dead letter holds its listing position, ``reason``, original ``payload`` and any known
    record fields. A row flagged ``awaits_page`` is resolved once its ``page_fetch_id`` references
    a usable page.
    """

    warehouse: Warehouse
    settings: CollectorSettings = DEFAULT_SETTINGS

    def table(self, collector: str) -> KeyedTable:
        """Return the dead-letter table for a collector."""
        schema = struct(_DEAD_LETTER_SCHEMA, **_EXTRA_FIELDS.get(collector, {}))
        # Resolved rows take precedence, so upserting the same rejects again does not reopen them.
        key = ["fetch_id", "item_position"]
        sequence = ["page_fetch_id"]
        return self.warehouse.table(f"dead_letters/{collector}", schema, key, sequence)

    def store(self, collector: str, inputs: InputTables) -> DataFrame:
        """Upsert a collector's rejects from ``inputs`` and return all of its dead letters."""
        table = self.table(collector)
        rejected = COLLECTORS[collector](inputs, self.settings).where(
            F.isnotnull("reason")
        )
        log.info(
            "%d skipped items and listings written to %s",
            table.upsert(rejected),
            table.path,
        )
        return table.read()

    def replayable(self) -> DataFrame:
        """Return the dead letters, resolved or not, rejected only for lacking a usable page."""
        api_rejects, blog_rejects = (
            self.table(collector).read() for collector in _USABLE_PAGES
        )
        return api_rejects.union(blog_rejects).where("awaits_page")

    def replay(self, article_pages: DataFrame) -> int:
        """Land unresolved dead letters that have a usable page in any crawl, and return the count.

        Records are landed before being marked resolved, so a failure in between loses no data.
        """
        recovered_count = 0
        for collector in _USABLE_PAGES:
            table = self.table(collector)
            pending = table.read().where(
                F.col("awaits_page") & F.isnull("page_fetch_id")
            )
            resolved = materialise(
                self._with_best_page(collector, pending, article_pages)
            )
            self.warehouse.raw.land(resolved, collected_at="fetched_at")
            recovered_count += table.upsert(resolved)
        log.info("%d dead letters were recovered", recovered_count)
        return recovered_count

    def _with_best_page(
        self, collector: str, dead_letters: DataFrame, pages: DataFrame
    ) -> DataFrame:
        """Inner join each dead letter to the latest usable page for its URL."""
        urls = dead_letters.select(F.col("article_url").alias("url"))
        fetches = prefilter_by_keys(filter_successful_fetches(pages), urls, ["url"])
        usable = _USABLE_PAGES[collector](fetches, self.settings)
        fetch_times = fetches.select("fetch_id", "url", "fetched_at")
        timestamped = usable.join(fetch_times.hint("merge"), "fetch_id")
        latest = last_per_key(timestamped, ["url"], ["fetched_at", "fetch_id"]).drop(
            "fetched_at"
        )
        latest = latest.withColumnsRenamed(
            {"url": "article_url", "fetch_id": "page_fetch_id"}
        )
        page_columns = latest.drop("article_url").columns
        return lookup_join(
            dead_letters.drop(*page_columns), latest, ["article_url"], "inner"
        )
