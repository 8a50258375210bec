"""Tests for the CLI across multiple runs on one warehouse. All records are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import utc, write_data_folder, write_json
from tests.comparing import assert_same_rows
from textwarden.catalogue import discover_queries
from textwarden.cli import main
from textwarden.plans.monitoring import schedule
from textwarden.plans.monitoring.runs import StageFailed
from textwarden.plans.reports.daily import threat_counts


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("textwarden.cli.build_session", lambda: spark)


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def records(**contents: str) -> list[dict]:
    defaults = {"source": "forum", "created_at_utc": "2025-03-01T10:00:00"}
    return [
        defaults | {"id": doc_id, "content": text} for doc_id, text in contents.items()
    ]


def make_lexicon_config(**patterns: str) -> dict:
    return {
        category: [{"pattern": pattern, "severity": "high"}]
        for category, pattern in patterns.items()
    }


def test_monitor_applies_document_updates_and_lexicon_changes(
    spark, run, warehouse, tmp_path
):
    chunks = tmp_path / "chunks"
    lexicon = tmp_path / "lexicon.json"
    output = tmp_path / "output"

    def run_and_get_matches():
        run(
            "monitor", "--chunks", chunks, "--lexicon", lexicon, "--as-of", "2025-03-02"
        )
        return warehouse.enriched.read().select("id", "keyword")

    write_json(lexicon, make_lexicon_config(theft="grab", noise="loud"))
    write_json(chunks / "1.json", records(a="grab it", b="a kit", c="loud"), minute=1)
    assert_same_rows(run_and_get_matches(), [("a", "grab"), ("b", None), ("c", "loud")])

    run("compact")
    write_json(lexicon, make_lexicon_config(theft="grab", tools="kit"))
    write_json(chunks / "2.json", records(a="withdrawn", d="grab kit"), minute=2)
    expected = [("a", None), ("b", "kit"), ("c", None), ("d", "grab"), ("d", "kit")]
    assert_same_rows(run_and_get_matches(), expected)
    counts_df = warehouse.daily_counts.read().select("category", "threat_count")
    assert_same_rows(counts_df, [("theft", 1), ("tools", 2)])

    run(
        "sql",
        "SELECT count(category), count(*) FROM enriched_table",
        "--output",
        output,
    )
    assert_same_rows(spark.read.parquet(str(output)), [(3, 5)])


def test_stages_run_as_separate_commands(run, tmp_path, capsys):
    write_json(tmp_path / "lexicon.json", make_lexicon_config(theft="grab"))
    write_json(tmp_path / "chunks/1.json", records(a="grab", b="", c="plain"))
    run("ingest", "--chunks", tmp_path / "chunks")
    run("lexicon", "--lexicon", tmp_path / "lexicon.json")
    for command in ("compact", "enrich", "report"):
        run(command)
    assert "|2025-03-01|forum|1|3|0.333|" in capsys.readouterr().out.replace(" ", "")


def test_watch_reads_each_file_once_regardless_of_age(run, warehouse, tmp_path):
    chunks = tmp_path / "chunks"
    write_json(chunks / "1.json", records(a="first", b="first"), minute=1)
    run("watch", "--chunks", chunks)
    write_json(chunks / "1.json", records(b="not read again"), minute=1)
    write_json(chunks / "2.json", records(a="second"), minute=2)
    write_json(chunks / "late.json", records(b="older"), minute=0)
    write_json(chunks / "3.json", "[{", minute=-100 * 24 * 60)
    run("watch", "--chunks", chunks)
    documents_df = warehouse.text.read().select("id", "content")
    assert_same_rows(documents_df, [("a", "second"), ("b", "first")])
    assert_same_rows(
        warehouse.corrupt_files.read().select("file_name", "body"), [("3.json", "[{")]
    )


def test_collect_accepts_custom_lookback_and_source_names(run, warehouse, tmp_path):
    post = {"id": "p", "selftext": "text", "created_utc": utc("2025-03-01").timestamp()}
    page = {
        "fetch_id": 1,
        "fetched_at": utc("2025-03-10"),
        "status": 200,
        "channel": "news",
    }
    page["body"] = json.dumps({"data": {"children": [{"data": post}]}})
    data_dir = write_data_folder(tmp_path / "data", forum_pages=[page])
    lexicon = tmp_path / "lexicon.json"
    write_json(lexicon, make_lexicon_config(theft="grab"))
    options = "--lookback-days", 9, "--sources", "news", "diary", "board"
    run("collect", "--data", data_dir, "--lexicon", lexicon, *options)
    assert_same_rows(
        warehouse.text.read().select("id", "source"), [("board__p", "board")]
    )
    assert_same_rows(warehouse.lexicon.read(), [("theft", "grab", "high")])


def test_dead_letter_is_replayed_and_ingested_after_page_is_fetched(
    run, warehouse, tmp_path
):
    fetch = {
        "fetch_id": 1,
        "crawl_id": 1,
        "fetched_at": utc("2025-03-02"),
        "status": 200,
    }
    item = {
        "type_of": "article",
        "id": 7,
        "url": "/7",
        "published_at": "2025-03-01T00:00:00",
    }
    page = fetch | {
        "crawl_id": 2,
        "url": "/7",
        "html": f"<div id=article-body><p>{'x' * 60}</p>",
    }
    listing_dir = write_data_folder(
        tmp_path / "first", api_pages=[fetch | {"body": json.dumps([item])}]
    )
    article_dir = write_data_folder(tmp_path / "second", article_pages=[page])
    for _ in range(2):
        run("rejects", "--data", listing_dir)
        run("replay", "--data", article_dir)
    run("ingest-raw")
    assert warehouse.raw.read().count() == 1
    assert_same_rows(warehouse.documents().select("id"), [("api_example__7",)])


def test_daily_runs_resume_after_failure(run, warehouse, tmp_path, monkeypatch):
    def count_once_then_fail(enriched_df):
        monkeypatch.setattr(schedule, "threat_counts", None)
        return threat_counts(enriched_df)

    raw_records = [
        record | {"record_id": day, "collected_at": utc(f"2025-07-0{day}")}
        for day, record in enumerate(records(a="grab", b="grab"), start=1)
    ]
    data_dir = write_data_folder(tmp_path / "data", raw_records=raw_records)
    lexicon = tmp_path / "lexicon.json"
    write_json(lexicon, make_lexicon_config(theft="grab"))
    monkeypatch.setattr(schedule, "threat_counts", count_once_then_fail)
    with pytest.raises(StageFailed, match="report for 2025-07-02"):
        run("daily", "--data", data_dir, "--lexicon", lexicon)
    monkeypatch.setattr(schedule, "threat_counts", count_once_then_fail)
    run("daily", "--data", data_dir, "--lexicon", lexicon)

    daily_schedule = schedule.Schedule(warehouse)
    day = F.day("run_date")
    assert_same_rows(
        daily_schedule.reports.read().select(day, "threat_count"), [(1, 1), (2, 2)]
    )
    outcomes_df = (
        daily_schedule.run_log.read()
        .where("stage = 'report'")
        .select(day, "succeeded", "rows")
    )
    assert_same_rows(outcomes_df, [(1, True, 1), (2, False, None), (2, True, 1)])


def test_failed_stage_stops_downstream_stages(run, warehouse, tmp_path):
    write_json(tmp_path / "lexicon.json", make_lexicon_config(theft="grab"))
    with pytest.raises(StageFailed, match="ingest files"):
        run(
            "monitor",
            "--chunks",
            tmp_path / "missing",
            "--lexicon",
            tmp_path / "lexicon.json",
        )
    assert not Path(warehouse.root).exists()


def test_query_accepts_date_override_only_when_supported(spark, awkward, tmp_path):
    args = [
        "--data",
        awkward,
        "--date",
        "2025-03-01",
        "--output",
        str(tmp_path / "result"),
    ]
    main(["query", "text_table_as_of", *args])
    run_dates_df = spark.read.parquet(args[-1]).select("run_date").distinct()
    assert_same_rows(run_dates_df, [(None,), (utc("2025-03-01").date(),)])
    with pytest.raises(SystemExit, match="takes no --date"):
        main(["query", "fetch_health", *args])


def test_every_query_is_listed_and_documented(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in descriptions if f"`{name}`" not in readme] == []
