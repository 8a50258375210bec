"""Collection jobs that land accepted records and count rejected items by reason."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from textwarden.collectors import api, blog, forum
from textwarden.collectors.rules import (
    DEFAULT_SETTINGS,
    KEPT,
    REJECT_REASONS,
    CollectorSettings,
    outcome,
)
from textwarden.functions import html
from textwarden.functions.evaluation import evaluate_once
from textwarden.schemas import LONG, RECORD_FIELDS
from textwarden.sources.inputs import InputTables
from textwarden.sources.landing import LISTING_ORDER, RawFolder

log = logging.getLogger(__name__)

# Builds candidate records from the fetched pages in a data directory.
Collector = Callable[[InputTables, CollectorSettings], DataFrame]


def from_api(
    inputs: InputTables, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build candidate records from the article API."""
    return api.build_candidates(
        inputs.read("api_pages"), inputs.read_spread("article_pages"), settings
    )


def from_blog(
    inputs: InputTables, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build candidate records from the blog."""
    archives = inputs.read_spread("blog_pages")
    articles = inputs.read_spread("article_pages")
    return blog.candidates(archives, articles, settings)


def from_forum(
    inputs: InputTables, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build candidate records from the forum."""
    return forum.candidates(inputs.read_spread("forum_pages"), settings)


# Register a new source's collector here to include it in every run and report.
COLLECTORS: dict[str, Collector] = {
    "api": from_api,
    "blog": from_blog,
    "forum": from_forum,
}


def accepted_records(*candidates: DataFrame) -> DataFrame:
    """Union the collectors' accepted records, including their listing order columns."""
    columns = *LISTING_ORDER, *RECORD_FIELDS
    accepted = (df.where(F.isnull("reason")).select(*columns) for df in candidates)
    return reduce(DataFrame.union, accepted)


def collect(
    inputs: InputTables,
    raw: RawFolder,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    names: Sequence[str] = tuple(COLLECTORS),
) -> dict[str, dict[str, int]]:
    """Land records from the named collectors and return their item counts by outcome.

    All collectors share one write and counts are observed during it, so pages are parsed once.
    """
    outcome_col = outcome()
    metrics = [
        F.count_if(outcome_col == name).alias(name) for name in (KEPT, *REJECT_REASONS)
    ]
    observations = {name: Observation() for name in names}
    observed_candidates = [
        COLLECTORS[name](inputs, settings).observe(observation, *metrics)
        for name, observation in observations.items()
    ]
    raw.land(accepted_records(*observed_candidates), collected_at="fetched_at")
    report = {}
    for name, observation in observations.items():
        report[name] = {
            outcome_name: count
            for outcome_name, count in observation.get.items()
            if count
        }
        log.info("collected %s: %s", name, report[name] or "nothing was listed")
    return report


def extract_paragraph_texts(
    pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract paragraph text from arbitrary HTML and flag whether it meets the minimum length."""
    paragraphs = F.coalesce(html.find_paragraphs(html.mark_tags("html")), F.array())
    texts = pages.select("page_id", evaluate_once(found=paragraphs)).select(
        "page_id",
        evaluate_once(
            content=html.join_text_lines(F.col("found")),
            paragraphs=F.size("found").cast(LONG),
        ),
    )
    return texts.withColumn("long_enough", ~settings.too_short("content"))
