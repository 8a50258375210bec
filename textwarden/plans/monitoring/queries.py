"""Monitoring entry points that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from textwarden.plans.monitoring import runs
from textwarden.plans.monitoring.schedule import Schedule
from textwarden.plans.reports.queries import END_OF_HISTORY
from textwarden.sources.inputs import InputTables
from textwarden.sources.warehouse import Warehouse


def collect_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sources into a copy of the text table, reload the lexicon and return the table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.text.copy_from(inputs.read("text_table"))
    runs.collect_and_load(inputs, inputs.read("mapping_files"), warehouse)
    return warehouse.documents()


def monitor_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three standard reports from the raw files and return the daily threat counts."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.text.copy_from(inputs.read("text_table"))
    warehouse.chunks.restore(inputs.read("raw_files"))
    revisions = inputs.read("mapping_files")
    reports = runs.monitor(warehouse.chunks, revisions, warehouse, END_OF_HISTORY)
    return reports["daily_threat_counts"]


def scheduled_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once per day of records and return the threat counts as of each run."""
    inputs = InputTables(spark, data_dir)
    schedule = Schedule(Warehouse.scratch(spark))
    schedule.start_from(inputs.read("text_table"), inputs.read("threat_mapping"))
    schedule.catch_up(inputs.read("raw_records"), inputs.read("mapping_files"))
    return schedule.reports.read()
