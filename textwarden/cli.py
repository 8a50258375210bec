"""Collect texts, store them in a warehouse, match them against a lexicon and report on threats."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from textwarden.catalogue import discover_queries
from textwarden.collectors.rules import CollectorSettings
from textwarden.plans.collection.dead_letters import DeadLetterStore
from textwarden.plans.collection.jobs import COLLECTORS
from textwarden.plans.ingestion.lexicon import reload_lexicon
from textwarden.plans.ingestion.text import ingest_chunks
from textwarden.plans.monitoring import runs
from textwarden.plans.monitoring.schedule import Schedule
from textwarden.session import build_session
from textwarden.sources.chunk_files import ChunkFolder
from textwarden.sources.inputs import InputTables
from textwarden.sources.landing import RawFolder
from textwarden.sources.lexicon_files import read_revisions
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming.ingestion import ingest_unread

_PREVIEW_WIDTH = 60


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "a name that 'list' shows",
    },
    "statement": {
        "help": "Spark SQL over text_table, threat_mapping and enriched_table"
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--chunks": {
        "required": True,
        "help": "folder of JSON files that hold arrays of records",
    },
    "--raw": {"help": "folder of landings and chunk files, if not the warehouse's own"},
    "--lexicon": {
        "required": True,
        "help": "the lexicon's JSON file, or a folder of revisions",
    },
    "--lookback-days": {
        "type": int,
        "default": CollectorSettings.lookback_days,
        "help": "skip items published more days than this before their fetch (%(default)s)",
    },
    "--min-length": {
        "type": int,
        "default": CollectorSettings.min_length,
        "help": "skip articles of this many characters or fewer (%(default)s)",
    },
    "--sources": {
        "nargs": 3,
        "default": (),
        "metavar": ("API", "BLOG", "FORUM"),
        "help": "your names for the three sources; they start the ids of the documents",
    },
    "--interval": {
        "help": "keep running, and look for input this often, as in '30 seconds'"
    },
    "--as-of": {
        "type": _parse_timestamp,
        "help": "count the last seven days from this time, not now",
    },
    "--date": {
        "type": _parse_timestamp,
        "help": "replaces the query's as-of or hold-out time",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; else a preview is shown"
    },
}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=_PREVIEW_WIDTH)


def _build_collector_settings(args: argparse.Namespace) -> CollectorSettings:
    return CollectorSettings(args.lookback_days, args.min_length, *args.sources)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse fetched pages into records, ingest them and reload the lexicon."""
    revisions = read_revisions(spark, args.lexicon)
    warehouse = Warehouse(spark, args.warehouse)
    runs.collect_and_load(
        InputTables(spark, args.data),
        revisions,
        warehouse,
        _build_collector_settings(args),
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert all JSON files in a folder into the text table, including rewritten files."""
    ingest_chunks(
        ChunkFolder(spark, args.chunks), Warehouse(spark, args.warehouse).text
    )


def _ingest_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert unprocessed landing records and chunk files into the text table."""
    warehouse = Warehouse(spark, args.warehouse)
    ingest_unread(
        RawFolder(spark, args.raw) if args.raw else warehouse.raw, warehouse.text
    )


def _store_rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write items rejected by the collectors to the dead-letter store."""
    dead_letters = DeadLetterStore(
        Warehouse(spark, args.warehouse), _build_collector_settings(args)
    )
    for collector in COLLECTORS:
        dead_letters.store(collector, InputTables(spark, args.data))


def _replay_dead_letters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay dead letters whose pages have since been fetched, staging them for 'ingest-raw'."""
    dead_letters = DeadLetterStore(
        Warehouse(spark, args.warehouse), _build_collector_settings(args)
    )
    dead_letters.replay(InputTables(spark, args.data).read("article_pages"))


def _backfill_daily_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the daily run for each past day of records that has not been processed."""
    records = InputTables(spark, args.data).read("raw_records")
    schedule = Schedule(Warehouse(spark, args.warehouse))
    today = datetime.now(UTC).date()
    schedule.catch_up(records, read_revisions(spark, args.lexicon), until=today)


def _ingest_new_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest new files and quarantine corrupt ones."""
    warehouse = Warehouse(spark, args.warehouse)
    runs.ingest_new_files(ChunkFolder(spark, args.chunks), warehouse, args.interval)


def _reload_lexicon(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the lexicon table with the latest readable configuration file."""
    table = Warehouse(spark, args.warehouse).lexicon
    if reload_lexicon(read_revisions(spark, args.lexicon), table) is None:
        raise SystemExit(f"no readable lexicon in {args.lexicon}")


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new and updated documents into the enriched table."""
    runs.update_enriched(Warehouse(spark, args.warehouse), args.interval)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and preview the daily count, daily ratio and latest-per-category reports."""
    for name, report in runs.deliver_reports(
        Warehouse(spark, args.warehouse), args.as_of
    ).items():
        print(name)
        report.orderBy(report.columns[0], ascending=False).show(truncate=_PREVIEW_WIDTH)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, lexicon, enrich and report in sequence."""
    revisions = read_revisions(spark, args.lexicon)
    warehouse = Warehouse(spark, args.warehouse)
    runs.monitor(ChunkFolder(spark, args.chunks), revisions, warehouse, args.as_of)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the text and enriched tables into new snapshots and print the superseded paths."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (warehouse.text, warehouse.enriched):
        table.compact()
        for path in table.superseded_paths():
            print(path)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    runs.register_views(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    query = discover_queries()[args.name]
    date_args = [args.date] if args.date else []
    if date_args and len(inspect.signature(query).parameters) == 2:
        raise SystemExit(f"{args.name} takes no --date")
    _write_or_show(query(spark, args.data, *date_args), args.output)


_COLLECTOR_OPTIONS = ("--lookback-days", "--min-length", "--sources")
_COMMANDS = {
    "collect": (_collect, "--data", "--lexicon", "--warehouse", *_COLLECTOR_OPTIONS),
    "rejects": (_store_rejects, "--data", "--warehouse", *_COLLECTOR_OPTIONS),
    "replay": (_replay_dead_letters, "--data", "--warehouse", *_COLLECTOR_OPTIONS),
    "ingest": (_ingest, "--chunks", "--warehouse"),
    "ingest-raw": (_ingest_raw, "--raw", "--warehouse"),
    "watch": (_ingest_new_files, "--chunks", "--warehouse", "--interval"),
    "lexicon": (_reload_lexicon, "--lexicon", "--warehouse"),
    "enrich": (_enrich, "--warehouse", "--interval"),
    "report": (_report, "--warehouse", "--as-of"),
    "monitor": (_monitor, "--chunks", "--lexicon", "--warehouse", "--as-of"),
    "daily": (_backfill_daily_runs, "--data", "--lexicon", "--warehouse"),
    "compact": (_compact, "--warehouse"),
    "sql": (_run_sql, "statement", "--warehouse", "--output"),
    "query": (_run_query, "name", "--data", "--date", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="textwarden", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the named queries and what each is for.")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so failures exit with a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:31}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("textwarden").setLevel(logging.INFO)
    args.run(build_session(), args)
