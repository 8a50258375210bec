"""Builders for small test tables and data folders. Rows are dicts; omitted fields are null."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textwarden.schemas import INPUT_TABLES


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_lexicon_rows(*entries: tuple) -> list[dict]:
    return [dict(zip(("category", "pattern", "severity"), entry)) for entry in entries]


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id string, size int"``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def append_table_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table in a data folder. Streams read files in the order added."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), path
    )
    os.utime(path, (1_750_000_000 + part_index,) * 2)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write a data folder with each given table split across two files and all others empty."""
    for table_name in INPUT_TABLES:
        rows = tables.get(table_name, [])
        append_table_file(folder, table_name, rows[0::2])
        if rows:
            append_table_file(folder, table_name, rows[1::2])
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def write_json(path: Path, value, minute: int = 0) -> None:
    """Write a value as JSON, or a string verbatim. ``minute`` offsets mtime from a fixed base."""
    path.parent.mkdir(parents=True, exist_ok=True)
    body = (
        value
        if isinstance(value, str)
        else json.dumps(value, indent=2, ensure_ascii=False)
    )
    path.write_text(body, encoding="utf-8")
    os.utime(path, (1_750_000_000 + 60 * minute,) * 2)
