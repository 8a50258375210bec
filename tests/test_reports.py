"""Test report results not covered by reference SQL, persisted reports and query plans."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests import brute_force
from tests.building import make_lexicon_rows, read_rows, table
from tests.comparing import assert_same_rows, get_physical_plan
from textwarden.operators.cleaning import latest_documents
from textwarden.operators.matching import Matcher
from textwarden.operators.upsert import upsert
from textwarden.plans.enrichment.enriched_table import backfill, enrich, rescan
from textwarden.plans.ingestion.queries import (
    approx_heavy_keys,
    approx_length_quantiles,
)
from textwarden.plans.reports import daily, queries
from textwarden.schemas import ENRICHED_FIELDS
from textwarden.sources.inputs import InputTables
from textwarden.sources.lexicon_files import get_current_lexicon


@pytest.fixture(params=["large_sample", "awkward"])
def estimated(request):
    return request.getfixturevalue(request.param)


def test_heavy_keys_are_within_error_bounds(spark, estimated):
    rows = read_rows(estimated, "raw_records")
    counts = Counter()
    for row in rows:
        keys = {("author", row["author"]), ("id", row["id"])}
        keys |= {("tag", tag) for tag in row["tags"] or []}
        counts.update(key for key in keys if key[1] is not None)
    estimates = {
        (kind, value): n
        for kind, value, n in approx_heavy_keys(spark, estimated).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.004 * len(rows)} <= set(
        estimates
    )
    assert all(counts[key] >= 0.002 * len(rows) for key in estimates)
    assert estimates == pytest.approx(
        {key: counts[key] for key in estimates}, abs=0.0005 * len(rows)
    )


def test_length_quantiles_are_within_rank_error_bounds(spark, estimated):
    lengths_by_group = defaultdict(list)
    for row in read_rows(estimated, "raw_records"):
        if row["content"] is not None:
            lengths_by_group[row["source"], row["collected_at"].date()].append(
                len(row["content"])
            )
    result_rows = approx_length_quantiles(spark, estimated).collect()
    assert len(result_rows) == 4 * len(lengths_by_group)
    for source, day, percentile, count, length in result_rows:
        lengths = sorted(lengths_by_group[source, day])
        assert count == len(lengths) and length in lengths
        assert 100 * bisect_right(lengths, length) >= (percentile - 0.5) * count
        assert 100 * bisect_left(lengths, length) <= (percentile + 0.5) * count


def test_rolling_author_counts_are_within_error_bounds(spark, estimated):
    lexicon = read_rows(estimated, "threat_mapping")
    authors = defaultdict(set)
    for row in read_rows(estimated, "text_table"):
        if row["author"] is not None and row["created_at_utc"]:
            for category, _, _ in brute_force.matches(row["content"], lexicon):
                authors[category, row["created_at_utc"].date()].add(row["author"])
    result_rows = queries.approx_rolling_threat_authors(spark, estimated).collect()
    assert sorted(row[:2] for row in result_rows) == sorted(authors)
    for category, day, *estimates in result_rows:
        daily_authors = [
            authors.get((category, day - timedelta(days=n)), set()) for n in range(7)
        ]
        assert estimates == pytest.approx(
            [len(daily_authors[0]), len(set().union(*daily_authors))], rel=0.05
        )


def test_risk_propagation_matches_brute_force(spark, folder):
    expected = {
        author: risks for author, *risks in brute_force.expected_author_risks(folder)
    }
    result_rows = queries.tag_risk_propagation(spark, folder).collect()
    assert sorted(row.author for row in result_rows) == sorted(expected)
    assert all(
        risks == pytest.approx(expected[author], abs=1e-12)
        for author, *risks in result_rows
    )


def test_incremental_refresh_is_idempotent_and_matches_full_recount(
    spark, awkward, warehouse
):
    inputs = InputTables(spark, awkward)
    stored_df = inputs.read("text_table")
    records_df = inputs.read("raw_records")
    matcher = inputs.matcher()
    subset_df = records_df.where("record_id % 2 = 0")
    counts = daily.CountReport.in_warehouse(warehouse, matcher)
    counts.recount(stored_df)
    assert not counts.refresh(stored_df, subset_df).isEmpty()
    assert counts.refresh(stored_df, subset_df).isEmpty()
    counts.refresh(upsert(stored_df, latest_documents(subset_df), ["id"]), records_df)
    merged_df = upsert(stored_df, latest_documents(records_df), ["id"])
    assert_same_rows(
        counts.report.read(), daily.threat_counts(matcher.match(merged_df))
    )


def test_rescan_matches_full_enrichment(spark, awkward, warehouse):
    inputs = InputTables(spark, awkward)
    enriched_table = warehouse.enriched
    documents_df = inputs.read("text_table")
    new_lexicon_df = get_current_lexicon(inputs.read("mapping_files"))
    backfill(documents_df, inputs.matcher(), enriched_table)
    rescan(enriched_table, inputs.read("threat_mapping"), new_lexicon_df)
    assert_same_rows(
        enriched_table.read().select(*ENRICHED_FIELDS),
        enrich(documents_df, Matcher(new_lexicon_df)),
    )


@pytest.mark.parametrize(
    "report", [queries.daily_threat_counts, queries.daily_threat_ratio]
)
def test_daily_reports_are_sorted_nulls_first(spark, awkward, report):
    rows = report(spark, awkward).collect()
    assert rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


def test_latest_matches_look_back_from_current_time_by_default(spark):
    now = datetime.now(UTC)
    age_days = {"recent": 6, "stale": 8}
    documents = [
        {"content": label, "created_at_utc": now - timedelta(age_days[label])}
        for label in age_days
    ]
    lexicon_df = table(
        spark,
        "threat_mapping",
        make_lexicon_rows(*((label, label, "low") for label in age_days)),
    )
    enriched_df = enrich(table(spark, "text_table", documents), Matcher(lexicon_df))
    assert_same_rows(
        daily.latest_per_category(enriched_df).select("category"), [("recent",)]
    )


def test_latest_matches_push_down_time_filter(spark, sample):
    plan = get_physical_plan(queries.latest_threat_per_category(spark, sample))
    assert "GreaterThanOrEqual(created_at_utc" in plan


def test_review_queue_applies_limit_before_shuffle(spark, sample):
    assert "20, Partial" in get_physical_plan(queries.review_queue(spark, sample))
