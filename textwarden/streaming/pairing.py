"""Join listed articles to their page fetches, regardless of arrival order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.collectors import api
from textwarden.collectors.rules import filter_successful_fetches
from textwarden.functions.times import MICROS_PER_MINUTE
from textwarden.schemas import INT, LONG, STRING, struct
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming.runner import StreamRunner, cached

_ARTICLE_KEY = ["listing_fetch_id", "item_position"]
_PAIR_SCHEMA = struct(listing_fetch_id=LONG, item_position=INT, page_fetch_id=LONG)
# A URL event is either a listing entry (1-based position) or a page fetch (position 0).
_URL_EVENT_SCHEMA = struct(
    fetch_id=LONG, item_position=INT, crawl_id=LONG, url=STRING, micros=LONG
)
_PAGE_ITEM_POSITION = 0


def _build_url_events(api_pages: DataFrame, article_pages: DataFrame) -> DataFrame:
    articles = api.extract_listed_articles(api_pages).where(F.col("url") != "")
    pages = filter_successful_fetches(article_pages).withColumn(
        "item_position", F.lit(_PAGE_ITEM_POSITION)
    )
    articles, pages = (
        df.withColumn("micros", F.unix_micros("fetched_at")).select(
            *_URL_EVENT_SCHEMA.names
        )
        for df in (articles, pages)
    )
    return articles.union(pages)


def _select_listed_articles(url_events: DataFrame) -> DataFrame:
    articles = url_events.where(F.col("item_position") != _PAGE_ITEM_POSITION)
    return articles.withColumnRenamed("fetch_id", "listing_fetch_id")


def _select_fetched_pages(url_events: DataFrame) -> DataFrame:
    pages = url_events.where(F.col("item_position") == _PAGE_ITEM_POSITION).drop(
        "item_position"
    )
    return pages.withColumnsRenamed(
        {"fetch_id": "page_fetch_id", "micros": "page_micros"}
    )


@dataclass(frozen=True)
class PagePairing:
    """Joins articles to successful fetches with the same URL and crawl, within the deadline.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the last
    unmatched articles. Instead, both sides are stored without their response bodies, and each
    batch is joined to the stored events for its time range.
    """

    sightings: KeyedTable
    pairs: KeyedTable
    deadline_minutes: int = 10

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> PagePairing:
        """Create a pairing backed by tables in ``warehouse``."""
        # Including the timestamp in the key enables predicate pushdown to every change set's files.
        event_key = ["fetch_id", "item_position", "micros"]
        return cls(
            warehouse.table("pairing/sightings", _URL_EVENT_SCHEMA, event_key),
            warehouse.table("pairing/pairs", _PAIR_SCHEMA, _PAIR_SCHEMA.names),
        )

    def follow(
        self, api_pages: DataFrame, article_pages: DataFrame, runner: StreamRunner
    ) -> None:
        """Consume both streams and upsert the pairs matched in each batch."""

        def write_batch(batch: DataFrame, _: int) -> int:
            with cached(batch):
                self.sightings.upsert(batch)
                stored_events = self._stored_around(batch)
                new_article_pairs = self._paired(
                    _select_listed_articles(batch), _select_fetched_pages(stored_events)
                )
                new_page_pairs = self._paired(
                    _select_listed_articles(stored_events), _select_fetched_pages(batch)
                )
                # Deduplicate: a pair with both sides in this batch appears in both joins.
                return self.pairs.upsert(
                    new_article_pairs.union(new_page_pairs).distinct()
                )

        runner.run(
            "page pairing", _build_url_events(api_pages, article_pages), write_batch
        )

    def read(self) -> DataFrame:
        """Return one row per pair, plus unmatched articles with a null ``page_fetch_id``."""
        articles = _select_listed_articles(self.sightings.read()).select(
            *_ARTICLE_KEY, "url"
        )
        return articles.join(self.pairs.read(), _ARTICLE_KEY, "left")

    @property
    def _deadline(self) -> int:
        return self.deadline_minutes * MICROS_PER_MINUTE

    def _stored_around(self, batch: DataFrame) -> DataFrame:
        min_micros, max_micros = (
            batch.agg(F.min("micros"), F.max("micros")).fillna(0).first()
        )
        in_range = F.col("micros").between(
            min_micros - self._deadline, max_micros + self._deadline
        )
        return self.sightings.read().where(in_range)

    def _paired(self, articles: DataFrame, pages: DataFrame) -> DataFrame:
        deadline_micros = self._deadline

        def floor_to_slot(micros_column: str) -> Column:
            return F.col(micros_column) - F.pmod(micros_column, deadline_micros)

        # Adding a time slot to the join key limits fan-out for frequently listed URLs.
        candidate_slots = F.explode(
            F.array(floor_to_slot("micros"), floor_to_slot("micros") + deadline_micros)
        )
        candidate_pairs = articles.withColumn("slot", candidate_slots).join(
            pages.withColumn("slot", floor_to_slot("page_micros")),
            ["crawl_id", "url", "slot"],
        )
        within_deadline = (F.col("page_micros") - F.col("micros")).between(
            0, deadline_micros
        )
        return candidate_pairs.where(within_deadline).select(*_PAIR_SCHEMA.names)
