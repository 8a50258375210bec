"""Document DataFrame helpers shared by several operators."""

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.operators.joins import MAX_BROADCAST_KEYS
from textwarden.scratch import materialise
from textwarden.session import overriding

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each write's shuffle files as soon as the write completes.

    Otherwise the shuffle files from every phase of an operator would accumulate on disk.
    """
    return overriding(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory so they survive executor loss."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialise(rows)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_columns_like(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Select the columns of ``model`` from ``rows``, in the same order."""
    return rows.select(*("`" + name.replace("`", "``") + "`" for name in model.columns))


def with_struct_fields(
    rows: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, overwriting any with the same name."""
    return rows.withColumns({name: struct_col[name] for name in names})


def join_by_id(documents: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join a narrow numeric ``lookup`` table on ``doc_id``, overwriting columns with the same name.

    The lookup table is counted first and broadcast if it is small, to avoid shuffling the texts.
    """
    value_columns = [name for name in lookup.columns if name != "doc_id"]
    can_broadcast = lookup.count() * len(lookup.columns) <= MAX_BROADCAST_KEYS
    return documents.drop(*value_columns).join(
        F.broadcast(lookup) if can_broadcast else lookup, "doc_id", how
    )


def exclude_by_id(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``doc_id``, preserving the column order."""
    remaining = join_by_id(documents, stored(excluded.select("doc_id")), "left_anti")
    return select_columns_like(remaining, documents)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row whose text sorts last and all rows with a null id.

    If ids are unique, as expected, this only scans the id column.
    """
    id_counts = documents.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = id_counts.where(F.col("count") > 1).select("doc_id")
    if duplicate_ids.count() == 0:
        return documents
    duplicate_ids = stored(duplicate_ids)
    duplicate_groups = join_by_id(documents, duplicate_ids, "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = duplicate_groups.agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    ).select("row.*")
    return exclude_by_id(documents, duplicate_ids).unionByName(deduplicated)


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
