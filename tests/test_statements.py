"""Test that each query with a reference SQL statement matches the DuckDB result for it."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext

import textwarden
from tests.comparing import assert_matches_sql, get_physical_plan
from textwarden.catalogue import discover_queries
from textwarden.plans.statements import statement
from textwarden.sources.inputs import InputTables

PACKAGE = Path(textwarden.__file__).parent
QUERIES = discover_queries()
STATEMENTS = {
    path.stem: statement(str(path.relative_to(PACKAGE)))
    for path in sorted(PACKAGE.rglob("*.sql"))
    if path.stem != "shared_views"
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert assert_matches_sql(
        result_df, STATEMENTS[name], folder
    ), "no rows prove nothing"


@pytest.mark.parametrize(
    "name",
    ["land_raw_records", "ingest_text_files", "text_version_history", "author_rings"],
)
def test_task_retries_do_not_change_results(spark, awkward, monkeypatch, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged loss of a task")

    def read_with_task_failure(inputs: InputTables, table_name: str):
        df = original_read(inputs, table_name)
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    original_read = InputTables.read
    monkeypatch.setattr(InputTables, "read", read_with_task_failure)
    assert assert_matches_sql(QUERIES[name](spark, awkward), STATEMENTS[name], awkward)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
