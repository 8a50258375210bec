"""Daily monitoring runs against the same tables, with catch-up after an outage."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.operators.matching import Matcher
from textwarden.plans.enrichment.enriched_table import backfill
from textwarden.plans.ingestion.lexicon import ActiveLexicon
from textwarden.plans.ingestion.text import latest_deliveries
from textwarden.plans.monitoring.backlog import Backlog, end_of_day, workspace
from textwarden.plans.monitoring.counting import FullCounter, assign_counters
from textwarden.plans.monitoring.runs import stage
from textwarden.plans.reports.daily import threat_counts
from textwarden.schemas import (
    BOOLEAN,
    DAILY_COUNTS,
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from textwarden.sources.keyed_table import KeyedTable
from textwarden.sources.warehouse import Warehouse
from textwarden.streaming.runner import cached

_LOG_ENTRY_SCHEMA = struct(
    run_date=DATE, stage=STRING, ended_at=TIMESTAMP, succeeded=BOOLEAN, rows=LONG
)
_LAST_STAGE = "report"


@dataclass(frozen=True)
class Schedule:
    """Runs the pipeline once per UTC day on which records were collected.

    Every stage is an idempotent upsert or overwrite, so a partially failed run is safe to retry.
    """

    warehouse: Warehouse

    @property
    def run_log(self) -> KeyedTable:
        """Audit table with the status and row count of every stage that was started."""
        return self.warehouse.table("runs/log", _LOG_ENTRY_SCHEMA)

    @property
    def reports(self) -> KeyedTable:
        """Snapshots of the full-table daily threat counts, taken after each run."""
        schema = struct(struct(run_date=DATE), DAILY_COUNTS)
        return self.warehouse.table("runs/daily_threat_counts", schema, ["run_date"])

    def start_from(self, documents: DataFrame, lexicon: DataFrame) -> None:
        """Seed the documents and lexicon, and backfill their matches, before the first run."""
        self.warehouse.text.copy_from(documents)
        self.warehouse.lexicon.replace(lexicon)
        backfill(documents, Matcher(lexicon), self.warehouse.enriched)

    def catch_up(
        self, raw_records: DataFrame, revisions: DataFrame, until: date = date.max
    ) -> list[date]:
        """Execute the pending runs before ``until`` in order, and return their run dates."""
        completed = self.run_log.read().where(
            F.col("succeeded") & (F.col("stage") == _LAST_STAGE)
        )
        lexicon = ActiveLexicon(revisions, self.warehouse.lexicon)
        with workspace(self.warehouse.spark) as scratch:
            backlog = Backlog(raw_records, completed, until, scratch)
            for run_date, counter in assign_counters(
                self.warehouse.enriched, backlog, scratch
            ).items():
                with cached(latest_deliveries(backlog.records(run_date))) as documents:
                    self._run(run_date, documents, lexicon, counter)
        return backlog.days

    def _run(
        self,
        run_date: date,
        documents: DataFrame,
        lexicon: ActiveLexicon,
        counter: FullCounter,
    ) -> None:
        enriched = self.warehouse.enriched

        def ingest() -> int:
            return self.warehouse.text.upsert(documents)

        def reload() -> int:
            return lexicon.reload(end_of_day(run_date))

        def enrich() -> int:
            return enriched.upsert(lexicon.matcher().match(documents, keep_benign=True))

        def report() -> int:
            counts = counter.add_up(
                run_date, threat_counts(counter.uncounted(run_date))
            )
            return self.reports.upsert(counts.withColumn("run_date", F.lit(run_date)))

        stages = {
            "ingest": ingest,
            "reload lexicon": reload,
            "enrich": enrich,
            _LAST_STAGE: report,
        }
        entries = []
        try:
            for stage_name, run_stage in stages.items():
                with stage(f"{stage_name} for {run_date}"):
                    row_count = run_stage()
                entries.append(
                    (run_date, stage_name, datetime.now(UTC), True, row_count)
                )
        except Exception:
            entries.append((run_date, stage_name, datetime.now(UTC), False, None))
            raise
        finally:
            self._log(entries)

    def _log(self, entries: list[tuple]) -> None:
        rows = (
            F.struct(*map(F.lit, entry)).cast(_LOG_ENTRY_SCHEMA) for entry in entries
        )
        self.run_log.upsert(
            self.warehouse.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
        )
