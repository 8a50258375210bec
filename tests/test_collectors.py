"""Tests for the collectors and their audits. All pages and payloads are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tests import brute_force
from tests.building import read_rows, table, utc, write_data_folder
from tests.comparing import assert_same_rows
from textwarden.collectors import api, forum
from textwarden.collectors.rules import CollectorSettings
from textwarden.plans.collection import audits, jobs, listings, queries
from textwarden.plans.collection.dead_letters import DeadLetterStore
from textwarden.plans.monitoring.queries import collect_and_ingest
from textwarden.plans.monitoring.runs import collect_and_load
from textwarden.sources.inputs import InputTables

BASE_FETCH = {
    "fetch_id": 1,
    "crawl_id": 1,
    "fetched_at": utc("2025-03-10T00:00"),
    "status": 200,
}


def make_api_tables(*articles: tuple[str, int]) -> dict[str, list[dict]]:
    """Build an API listing and its article pages from (publish time, content length) pairs."""
    items = [
        {
            "type_of": "article",
            "id": article_id,
            "url": f"/{article_id}",
            "published_at": published_at,
        }
        for article_id, (published_at, _) in enumerate(articles)
    ]
    pages = [
        BASE_FETCH
        | {
            "fetch_id": i,
            "url": f"/{i}",
            "html": f"<div id=article-body><p>{text}</p></div>",
        }
        for i, text in enumerate("🐍" * (length - 1) for _, length in articles)
    ]
    return {
        "api_pages": [BASE_FETCH | {"body": json.dumps(items)}],
        "article_pages": pages,
    }


def make_forum_page(*posts: dict) -> dict:
    body = {"data": {"children": [{"data": post} for post in posts]}}
    return BASE_FETCH | {"channel": "news", "body": json.dumps(body)}


def collect_reject_reasons(candidates_df) -> list[str | None]:
    return [row.reason for row in candidates_df.orderBy("item_position").collect()]


def test_api_articles(spark, folder):
    accepted, rejects = brute_force.api_articles(folder)
    assert accepted and rejects
    assert_same_rows(queries.collect_api_articles(spark, folder), accepted.values())
    assert_same_rows(queries.rejected_api_articles(spark, folder), rejects)


def test_blog_articles(spark, folder):
    accepted, rejects = brute_force.blog_outcomes(folder)
    assert accepted and rejects
    assert_same_rows(queries.collect_blog_articles(spark, folder), accepted.values())
    assert_same_rows(queries.rejected_blog_articles(spark, folder), rejects)


def test_rejected_forum_posts(spark, folder):
    assert_same_rows(
        queries.rejected_forum_posts(spark, folder),
        brute_force.expected_forum_rejects(folder),
    )


@pytest.mark.parametrize("data", ["large_sample", "awkward"])
def test_replayed_dead_letters(spark, request, data):
    folder = request.getfixturevalue(data)
    dead_letters_df = queries.replay_dead_letters(spark, folder)
    expected = brute_force.expected_recovered_articles(folder)
    assert expected
    assert_same_rows(dead_letters_df.where("page_fetch_id IS NOT NULL"), expected)
    pending = dead_letters_df.where("page_fetch_id IS NULL").collect()
    assert pending and all(
        row.id and row.article_url and row.count(None) == 7 for row in pending
    )


def test_archive_pages_without_content_div_are_refetched(spark, tmp_path):
    responses = {
        1: "<p>Back soon</p>",
        2: "<div id=content></div>",
        3: "<!-- <div id=content> -->",
    }
    pages = [
        BASE_FETCH | {"fetch_id": i, "crawl_id": i, "html": html}
        for i, html in responses.items()
    ]
    refetch_df = queries.refetch_plan(
        spark, write_data_folder(tmp_path, blog_pages=pages)
    )
    assert_same_rows(
        refetch_df.select("kind", "crawl_id"),
        [("blog_archive", 1), ("blog_archive", 3)],
    )


def test_archive_entries(spark, awkward):
    expected = []
    for page in read_rows(awkward, "blog_pages"):
        entries = brute_force.parse_html(page["html"]).select("div#content article")
        for position, entry in enumerate(
            entries if page["status"] == 200 else [], start=1
        ):
            link = entry.first("h2.entry-title a")
            summary = entry.first("div.entry-summary p")
            post_id = entry.attributes.get("id", "").removeprefix("post-") or None
            fields = (
                post_id,
                link.text,
                link.attributes.get("href"),
                summary and summary.text,
            )
            expected.append((page["fetch_id"], page["for_date"], position, *fields))
    assert_same_rows(queries.html_articles(spark, awkward), expected)


def test_blog_page_fields(spark, awkward):
    expected = []
    for row in read_rows(awkward, "article_pages"):
        page = brute_force.parse_html(row["html"])
        if (row["source"], row["status"]) == ("blog_example", 200):
            author = page.first("span.author.vcard a")
            footer = page.first("footer.entry-meta")
            time_element = page.first("time.entry-date.updated")
            updated_at = time_element and brute_force.parse_utc_timestamp(
                time_element.attributes.get("datetime")
            )
            body = page.first("div.entry-content div.pf-content")
            content = body and brute_force.join_text_lines(body.children)
            tags = brute_force.extract_footer_tags(footer)
            expected.append(
                (row["fetch_id"], author and author.text, tags, updated_at, content)
            )
    assert_same_rows(queries.normalise_html(spark, awkward), expected)


def test_blog_page_without_body_keeps_other_fields(spark, tmp_path):
    html = (
        '<span class="author vcard"><a>Ann</a></span><footer class="entry-meta"></footer>'
        '<time class="entry-date updated" datetime="2025-03-01T01:00:00+01:00"></time>'
    )
    page = BASE_FETCH | {"source": "blog_example", "html": html}
    actual_df = queries.normalise_html(
        spark, write_data_folder(tmp_path, article_pages=[page])
    )
    assert_same_rows(actual_df, [(1, "Ann", [], utc("2025-03-01"), None)])


def test_sources_are_unioned_with_common_schema(spark, awkward):
    articles, _ = brute_force.api_articles(awkward)
    sources = (
        articles,
        brute_force.expected_blog_articles(awkward),
        brute_force.expected_forum_posts(awkward),
    )
    expected = [record for accepted in sources for record in accepted.values()]
    assert_same_rows(queries.union_sources(spark, awkward), expected)


def test_blog_markup_audit(spark, folder):
    assert_same_rows(
        queries.blog_markup_audit(spark, folder),
        brute_force.expected_blog_markup(folder),
    )


def test_paragraph_text(spark, folder):
    expected = []
    for page in read_rows(folder, "pages"):
        paragraphs = brute_force.extract_paragraphs(page["html"])
        content = "".join(f"{paragraph}\n" for paragraph in paragraphs)
        expected.append((page["page_id"], content, len(paragraphs), len(content) > 50))
    assert_same_rows(queries.html_paragraph_text(spark, folder), expected)


@pytest.mark.parametrize("max_edges_in_task", [0, 1_000])
def test_cursor_chains(spark, folder, max_edges_in_task):
    chains_df = listings.cursor_chains(
        InputTables(spark, folder).read("forum_pages"), max_edges_in_task
    )
    assert_same_rows(chains_df, brute_force.expected_cursor_chains(folder))


def test_outcome_counts_reconcile_for_each_source(spark, awkward):
    counts = Counter()
    for row in queries.reject_counts(spark, awkward).collect():
        counts[row.source, row.outcome] += row["items"]
    accepted, rejects = brute_force.api_articles(awkward)
    api_counts = {
        outcome: n for (source, outcome), n in counts.items() if source == "api_example"
    }
    assert api_counts == {
        "kept": len(accepted),
        **Counter(reject[-1] for reject in rejects),
    }
    assert counts["blog_example", "kept"] == len(
        brute_force.expected_blog_articles(awkward)
    )
    assert counts["forum_example", "kept"] == len(
        brute_force.expected_forum_posts(awkward)
    )


def test_ingest_upserts_last_listed_record(spark, folder):
    expected = {row["id"]: row for row in read_rows(folder, "text_table")}
    articles, _ = brute_force.api_articles(folder)
    for accepted in (
        articles,
        brute_force.expected_blog_articles(folder),
        brute_force.expected_forum_posts(folder),
    ):
        expected |= {
            accepted[position][0]: accepted[position] for position in sorted(accepted)
        }
    assert_same_rows(collect_and_ingest(spark, folder), expected.values())


@pytest.mark.parametrize(
    "collector_settings, expected",
    [
        (CollectorSettings(), [None, "too_old", "too_short"]),
        (CollectorSettings(lookback_days=6, min_length=49), [None, None, None]),
    ],
)
def test_lookback_and_minimum_length_boundaries(spark, collector_settings, expected):
    tables = make_api_tables(
        ("2025-03-05T00:00:00Z", 51),
        ("2025-03-05T00:59:59+01:00", 51),
        ("2025-03-09T00:00:00", 50),
    )
    api_pages_df, article_pages_df = (
        table(spark, name, rows) for name, rows in tables.items()
    )
    assert (
        collect_reject_reasons(
            api.build_candidates(api_pages_df, article_pages_df, collector_settings)
        )
        == expected
    )


def test_out_of_range_timestamp_rejects_only_affected_post(spark):
    page = make_forum_page(
        *({"selftext": "x", "created_utc": t} for t in (1e300, -1e300, 1741564800))
    )
    candidates_df = forum.candidates(table(spark, "forum_pages", [page]))
    assert collect_reject_reasons(candidates_df) == ["bad_time", "too_old", None]


def test_collect_reports_rejects_and_writes_iso_timestamps(spark, tmp_path, warehouse):
    tables = make_api_tables(("2025-03-09T01:00:00.000007+01:00", 60), ("soon", 60))
    inputs = InputTables(spark, write_data_folder(tmp_path / "data", **tables))
    report = jobs.collect(inputs, warehouse.raw, names=["api"])
    assert report == {"api": {"kept": 1, "bad_time": 1}}
    (file,) = Path(warehouse.raw.path).rglob("*.json")
    line = file.read_text(encoding="utf-8")
    assert json.loads(line)["created_at_utc"] == "2025-03-09T00:00:00.000007+00:00"
    assert "🐍" in line


def test_collect_writes_no_file_when_all_items_are_rejected(spark, tmp_path, warehouse):
    inputs = InputTables(
        spark, write_data_folder(tmp_path / "data", forum_pages=[make_forum_page({})])
    )
    report = jobs.collect(inputs, warehouse.raw)
    assert report == {"api": {}, "blog": {}, "forum": {"missing_text": 1}}
    assert not list(Path(warehouse.raw.path).rglob("*.json"))


def test_late_arriving_pages_do_not_overwrite_newer_records(spark, tmp_path, warehouse):
    def ingest_posts(day: str, *ids: str) -> None:
        posts = (
            {"id": post_id, "selftext": day, "created_utc": utc(day).timestamp()}
            for post_id in ids
        )
        pages = [make_forum_page(*posts) | {"fetched_at": utc(day)}]
        inputs = InputTables(
            spark, write_data_folder(tmp_path / day, forum_pages=pages)
        )
        collect_and_load(inputs, inputs.read("mapping_files"), warehouse)

    ingest_posts("2025-03-02", "a")
    ingest_posts("2025-03-01", "a", "b")
    expected = [("forum_example__a", "2025-03-02"), ("forum_example__b", "2025-03-01")]
    assert_same_rows(warehouse.text.read().select("id", "content"), expected)


def test_dead_letters_preserve_original_json_or_html(spark, tmp_path, warehouse):
    item = '{"type_of": "article",  "unknown": [1.50, "é"]}'
    compact_json = json.dumps(
        json.loads(item), separators=(",", ":"), ensure_ascii=False
    )
    body = f'[{{"type_of": "video"}}, {item}]'
    pages = [BASE_FETCH | {"body": body}, BASE_FETCH | {"fetch_id": 2, "body": "[{"}]
    entry = "<article id='post-1'><p>No title &amp; no link</p>"
    archives = [BASE_FETCH | {"html": f"<div id=content>{entry}</article></div>"}]
    tables = {
        "blog_pages": archives,
        "forum_pages": [make_forum_page(None, {"other": 1})],
    }
    inputs = InputTables(
        spark, write_data_folder(tmp_path / "data", api_pages=pages, **tables)
    )
    expected = {
        "api": [(1, 2, "missing_url", compact_json), (2, 0, "bad_listing", "[{")],
        "blog": [(1, 1, "missing_title", entry)],
        "forum": [(1, 2, "missing_text", '{"other":1}')],
    }
    for collector in ("api", *expected):
        dead_letters_df = DeadLetterStore(warehouse).store(collector, inputs)
        actual_df = dead_letters_df.select(
            "fetch_id", "item_position", "reason", "payload"
        )
        assert_same_rows(actual_df, expected[collector])


def test_next_run_ingests_raw_records_written_before_crash(spark, tmp_path, warehouse):
    def make_inputs(day: str) -> InputTables:
        page = make_forum_page(
            {"id": day, "selftext": day, "created_utc": utc(day).timestamp()}
        )
        pages = [page | {"fetched_at": utc(day)}]
        return InputTables(spark, write_data_folder(tmp_path / day, forum_pages=pages))

    jobs.collect(make_inputs("2025-03-01"), warehouse.raw, names=["forum"])
    inputs = make_inputs("2025-03-02")
    collect_and_load(inputs, inputs.read("mapping_files"), warehouse)
    assert_same_rows(
        warehouse.documents().select("content"), [("2025-03-01",), ("2025-03-02",)]
    )


def test_audit_counts_empty_values_of_any_json_type(spark):
    empty = [None, False, 0, 0.0, "", [], {}]
    non_empty = [" ", "0", "null", True, 0.5, [0], {"a": None}]
    page = make_forum_page({}, *({"title": value} for value in empty + non_empty))
    items_df = audits.payload_items(
        table(spark, "api_pages", []), table(spark, "forum_pages", [page])
    )
    title_stats = (
        audits.missing_attributes(items_df).where("attribute = 'title'").first()
    )
    assert (
        title_stats.item_count,
        title_stats.missing_count,
        title_stats.empty_count,
    ) == (15, 1, len(empty))
