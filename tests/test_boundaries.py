"""Boundary tests for the report rules, with hand-computed expected rows. All data is synthetic."""

from datetime import timedelta

import pytest

from tests.building import make_lexicon_rows, utc, write_data_folder
from tests.comparing import assert_same_rows
from textwarden.catalogue import discover_queries

START = utc("2025-02-22")
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
LEXICON = make_lexicon_rows(("theft", "grab", "high"), ("tools", "kit", "low"))


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        return discover_queries()[name](
            spark, write_data_folder(tmp_path, threat_mapping=LEXICON, **tables)
        )

    return run_query


def posts(*entries: tuple[timedelta, str]) -> list[dict]:
    """Build one author's documents from (offset from START, text) tuples, with ids from 0."""
    common_fields = {"source": "forum", "author": "ann"}
    return [
        common_fields
        | {"id": str(doc_id), "created_at_utc": START + offset, "content": content}
        for doc_id, (offset, content) in enumerate(entries)
    ]


def deliveries(*entries: tuple[str, timedelta, str]) -> list[dict]:
    """Build raw records published at START from (id, collection delay, text) tuples."""
    common_fields = {"source": "forum", "created_at_utc": START.isoformat()}
    return [
        common_fields
        | {
            "record_id": n,
            "id": doc_id,
            "collected_at": START + delay,
            "content": content,
        }
        for n, (doc_id, delay, content) in enumerate(entries)
    ]


def test_threat_ratio_rounds_half_up(query):
    result_df = query(
        "daily_threat_ratio", text_table=posts((HOUR, "grab"), *[(HOUR, "")] * 15)
    )
    assert_same_rows(result_df, [(START.date(), "forum", 1, 16, 0.063)])


def test_document_ratio_counts_document_with_two_matches_once(query):
    result_df = query(
        "daily_document_ratio", text_table=posts((HOUR, "grab kit"), *[(HOUR, "")] * 2)
    )
    assert_same_rows(result_df, [(START.date(), "forum", 1, 2, 0.333)])


def test_daily_counts_split_at_midnight_utc(query):
    documents = posts((-TICK, "grab"), (0 * DAY, "GRAB grab"), (DAY - TICK, "grabbing"))
    result_df = query("daily_threat_counts", text_table=documents).select(
        "event_date", "threat_count"
    )
    assert_same_rows(result_df, [((START - DAY).date(), 1), (START.date(), 2)])


def test_latest_threat_includes_match_exactly_seven_days_old(query):
    result_df = query(
        "latest_threat_per_category",
        text_table=posts((0 * DAY, "grab"), (-TICK, "kit")),
    )
    assert_same_rows(
        result_df, [("0", "forum", "grab", START, "theft", "grab", "high")]
    )


def test_silence_gap_must_exceed_24_hours(query):
    documents = posts((0 * DAY, ""), (DAY, ""), (2 * DAY + TICK, ""))
    result_df = query("source_silence_gaps", text_table=documents)
    assert_same_rows(
        result_df, [("forum", START + DAY, START + 2 * DAY + TICK, 24 + TICK / HOUR)]
    )


def test_repeat_offender_window_includes_168_hour_boundary_and_ties(query):
    offsets = 0 * DAY, DAY, 168 * HOUR, 8 * DAY + TICK, *[20 * DAY] * 3
    result_df = query(
        "repeat_offenders",
        text_table=posts(*((offset, "grab kit") for offset in offsets)),
    )
    assert_same_rows(
        result_df.select("id", "flagged_in_week"), [(doc_id, 3) for doc_id in "2456"]
    )


@pytest.mark.parametrize(
    "before, today, is_spike",
    [(0, 4, False), (0, 5, True), (14, 6, False), (14, 7, True)],
)
def test_spike_requires_five_documents_and_over_three_times_the_mean(
    query, before, today, is_spike
):
    day_offsets = [-8] * 30 + [-7] * before + [0] * today
    result_df = query(
        "threat_spikes", text_table=posts(*((day * DAY, "grab") for day in day_offsets))
    )
    assert max(result_df.collect()) == (
        "theft",
        START.date(),
        today,
        before / 7,
        is_spike,
    )


@pytest.mark.parametrize("count, median, p95", [(20, 10.0, 19.0), (21, 11.0, 20.0)])
def test_delay_percentiles_use_nearest_rank(query, count, median, p95):
    records = deliveries(
        *((str(n), timedelta(seconds=n), "grab") for n in range(1, count + 1))
    )
    result_df = query("detection_delay", raw_records=records)
    assert_same_rows(result_df, [("forum", count, median, p95, float(count))])


def test_lookback_counts_calendar_days(query):
    records = deliveries(("a", 6 * DAY - TICK, ""), ("b", 6 * DAY, ""), ("c", -DAY, ""))
    result_df = query("lookback_yield", raw_records=records).select(
        "lookback_days", "kept"
    )
    assert_same_rows(result_df, enumerate([1, 1, 1, 1, 1, 2, 3, 3]))


def test_min_length_is_exclusive_and_counts_code_points(query):
    result_df = query(
        "min_length_yield", text_table=posts((DAY, "🐍" * 50), (DAY, " " * 51))
    )
    expected = [(0, 2), (25, 2), (50, 1), (100, 0), (200, 0), (500, 0)]
    assert_same_rows(result_df.select("min_length", "kept"), expected)


def test_review_queue_returns_top_twenty_and_breaks_ties_by_id(query):
    documents = posts(*[(HOUR, "kit")] * 20, (HOUR, "grab"), (HOUR, "grab kit"))
    result_df = query("review_queue", text_table=documents).select("place", "id")
    expected_ids = [21, 20, 0, 1, *range(10, 20), *range(2, 8)]
    assert_same_rows(result_df, enumerate(map(str, expected_ids), start=1))


def test_reverting_to_earlier_text_creates_new_version(query):
    records = deliveries(*(("a", n * HOUR, text) for n, text in enumerate("xxyx")))
    result_df = query("text_version_history", raw_records=records)
    expected = [
        (1, "x", START + 2 * HOUR, 2),
        (2, "y", START + 3 * HOUR, 1),
        (3, "x", None, 1),
    ]
    assert_same_rows(
        result_df.select("version", "content", "valid_to", "deliveries"), expected
    )


def test_first_version_is_not_reported_as_edit(query):
    records = deliveries(("0", HOUR, "kit"), ("new", HOUR, "grab"))
    result_df = query(
        "threat_edits", text_table=posts((DAY, "grab")), raw_records=records
    )
    expected = [("0", "grab", "removed"), ("0", "kit", "added")]
    assert_same_rows(result_df.select("id", "keyword", "change"), expected)


def test_gap_of_exactly_30_minutes_does_not_split_burst(query):
    documents = posts((0 * HOUR, "grab"), (HOUR / 2, "grab"), (HOUR + TICK, "grab"))
    result_df = query("stream_author_bursts", text_table=documents)
    assert_same_rows(result_df, [("forum", "ann", START, START + HOUR / 2, 2)])


def test_window_start_is_inclusive_and_end_is_exclusive(query):
    result_df = query("stream_severe_windows", text_table=posts((0 * HOUR, "grab kit")))
    expected = [
        (START - n * HOUR, START + (6 - n) * HOUR, "theft", 1, 0) for n in range(6)
    ]
    assert_same_rows(result_df, expected)
