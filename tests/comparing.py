"""Helpers for comparing results as multisets of rows."""

import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from textwarden.schemas import INPUT_TABLES


def plain(value):
    """Normalize to a hashable value, with naive UTC timestamps and 11-significant-digit floats."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(plain, collect_as_dicts(rows) if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {str(extra[:3]):.900}; "
        f"{len(missing)} missing rows, such as {str(missing[:3]):.900}"
    )


def run_sql(
    query: str, folder: str, tables: Iterable[str]
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in tables:
            path = Path(folder, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table_name)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    df: DataFrame, query: str, folder: str, tables: Iterable[str] = tuple(INPUT_TABLES)
) -> int:
    """Assert that ``df`` has the same columns and rows as the SQL query. Return the row count."""
    expected_columns, expected_rows = run_sql(query, folder, tables)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan from ``explain``; it is the final plan if ``df`` was collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the input columns of every shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
