"""Blog collector: parses daily HTML archives and joins each entry to its article page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.collectors import rules
from textwarden.collectors.article_pages import markup_if_contains, with_latest_page
from textwarden.collectors.rules import DEFAULT_SETTINGS, CollectorSettings
from textwarden.functions import html
from textwarden.functions.evaluation import bind, evaluate_once
from textwarden.functions.html import Selector
from textwarden.functions.text import is_empty
from textwarden.functions.times import parse_iso_time

# Archive page selectors.
_ARCHIVE_SELECTOR = Selector("div", attributes={"id": "content"})
_ENTRY_SELECTOR = Selector("article")
_ENTRY_ID_PREFIX = "post-"
_TITLE_LINK_SELECTORS = (Selector("h2", classes=("entry-title",)), Selector("a"))
_SUMMARY_SELECTORS = (Selector("div", classes=("entry-summary",)), Selector("p"))

# Article page selectors.
AUTHOR_SELECTORS = (Selector("span", classes=("author", "vcard")), Selector("a"))
UPDATED_SELECTOR = Selector("time", classes=("entry-date", "updated"))
BODY_SELECTORS = (
    Selector("div", classes=("entry-content",)),
    Selector("div", classes=("pf-content",)),
)
FOOTER_SELECTOR = Selector("footer", classes=("entry-meta",))
_TAG_LINK_SELECTOR = Selector("a", attributes={"rel": "category tag"})


def find_archive_tag() -> Column:
    """Return the archive's opening tag in ``html``, or null for other pages such as notices."""
    return html.find_first_tag(html.mark_tags("html"), _ARCHIVE_SELECTOR)


def extract_archive_entries(blog_pages: DataFrame) -> DataFrame:
    """Return one row per archive entry, with its ``post_id``, ``title``, ``url`` and ``summary``.

    Missing fields are null. A non-archive page yields a single row at position 0.
    ``payload`` holds the entry's HTML, or the full HTML of a non-archive page.
    """
    entries = html.elements(
        html.first(html.mark_tags("html"), _ARCHIVE_SELECTOR), _ENTRY_SELECTOR
    )
    listings = rules.filter_successful_fetches(blog_pages).select(
        "fetch_id",
        "crawl_id",
        "fetched_at",
        "for_date",
        "html",
        evaluate_once(items=entries),
    )
    entry, link = F.col("item"), F.col("link")
    fields = evaluate_once(
        post_id=F.replace(html.attribute(entry, "id"), F.lit(_ENTRY_ID_PREFIX)),
        title=html.text(link),
        url=html.attribute(link, "href"),
        summary=html.text(html.first(entry, *_SUMMARY_SELECTORS)),
    )
    entries_with_links = rules.explode_listings(listings).select(
        "*", evaluate_once(link=html.first(entry, *_TITLE_LINK_SELECTORS))
    )
    payload = F.coalesce(html.unmark_tags(entry), "html").alias("payload")
    return entries_with_links.select("*", fields, payload).drop("item", "link", "html")


def extract_page_fields(
    article_pages: DataFrame, markup: Column | None = None
) -> DataFrame:
    """Extract ``author``, ``tags``, ``updated`` and ``content`` per fetch, or null if missing."""
    page, time_tag = F.col("page"), F.col("stamp")
    tag_links = html.elements(html.first(page, FOOTER_SELECTOR), _TAG_LINK_SELECTOR)
    fields = evaluate_once(
        author=html.text(html.first(page, *AUTHOR_SELECTORS)),
        tags=F.transform(tag_links, html.text),
        updated=bind(html.attribute(time_tag, "datetime"), parse_iso_time),
        content=html.join_child_text_lines(html.first(page, *BODY_SELECTORS)),
    )
    markup = html.mark_tags("html") if markup is None else markup
    return (
        article_pages.select(
            "fetch_id",
            F.isnotnull("html").alias("has_page"),
            evaluate_once(page=markup),
        )
        .select("*", evaluate_once(stamp=html.find_first_tag(page, UPDATED_SELECTOR)))
        .select("fetch_id", "has_page", time_tag.isNotNull().alias("has_time"), fields)
    )


def _extract_validation_fields(article_pages: DataFrame) -> DataFrame:
    """Extract page fields for validation.

    Pages without the author class are not parsed, as they are rejected regardless of other fields.
    """
    return extract_page_fields(
        article_pages, markup_if_contains(AUTHOR_SELECTORS[0].classes[-1])
    )


def _page_reject_reason(settings: CollectorSettings) -> Column:
    return rules.first_reject_reason(
        no_page=~F.col("has_page").eqNullSafe(True),
        no_author=F.isnull("author"),
        no_footer=F.isnull("tags"),
        no_time=~F.col("has_time"),
        bad_time=F.isnull("updated"),
        no_body=F.isnull("content"),
        too_short=settings.too_short("content"),
    )


def usable_pages(
    article_pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the fetches that pass page validation, with their extracted record fields."""
    valid_pages = _extract_validation_fields(article_pages).where(
        _page_reject_reason(settings).isNull()
    )
    return valid_pages.drop("has_page", "has_time").withColumnRenamed(
        "updated", "created_at_utc"
    )


def candidates(
    blog_pages: DataFrame,
    article_pages: DataFrame,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one candidate row per archive entry or malformed archive.

    The lookback window applies to the archive date.
    """
    entry_reason = rules.first_reject_reason(
        bad_listing=rules.is_bad_listing(),
        too_old=settings.too_old(F.col("for_date")),
        missing_title=F.isnull("title"),
        missing_summary=F.isnull("summary"),
        missing_url=is_empty("url"),
    )
    page_reason = _page_reject_reason(settings)
    id_reason = rules.first_reject_reason(missing_id=F.isnull("post_id"))
    is_valid_entry = F.coalesce(entry_reason, id_reason).isNull()
    return rules.select_candidate_columns(
        with_latest_page(
            extract_archive_entries(blog_pages),
            article_pages,
            _extract_validation_fields(article_pages),
        ),
        F.coalesce(entry_reason, page_reason, id_reason),
        F.col("payload"),
        (is_valid_entry & page_reason.isNotNull()).alias("awaits_page"),
        id=rules.record_id(settings.blog_source, F.col("post_id")),
        source=F.lit(settings.blog_source),
        author=F.col("author"),
        article_url=F.col("url"),
        title=F.col("title"),
        short_description=F.col("summary"),
        created_at_utc=F.col("updated"),
        tags=F.col("tags"),
        content=F.col("content"),
    )
