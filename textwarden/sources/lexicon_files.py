"""Lexicon configuration files: JSON objects that map each category to a list of entries.

    {"fraud": [{"pattern": "stolen card", "severity": "high"}]}

A DataFrame of revisions has the columns ``revision`` (higher is newer), ``saved_at`` and ``body``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from textwarden.functions.evaluation import bind, evaluate_once
from textwarden.functions.payloads import parse_json
from textwarden.schemas import STRING, struct

_CONFIG_SCHEMA = MapType(STRING, ArrayType(struct(pattern=STRING, severity=STRING)))


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Read a configuration file or folder as revisions numbered by modification time."""
    saved_at = F.col("_metadata.file_modification_time")
    # Modification times have millisecond precision, so break ties with a hash of the file name.
    revision = (
        F.unix_millis(saved_at) * 1_000_000 + F.crc32("_metadata.file_name") % 1_000_000
    )
    return spark.read.text(path, wholetext=True).select(
        revision.alias("revision"),
        saved_at.alias("saved_at"),
        F.col("value").alias("body"),
    )


def parse_revisions(revisions: DataFrame) -> DataFrame:
    """Replace ``body`` with parsed ``entries`` in file order, or null if any part is invalid."""

    def get_category_entries(category: Column) -> Column:
        return F.transform(
            category["value"],
            lambda entry: entry.withField("category", category["key"]),
        )

    categories = F.map_entries(parse_json("body", _CONFIG_SCHEMA))
    entries = bind(
        F.flatten(F.transform(categories, get_category_entries)),
        lambda items: F.when(F.forall(items, lambda item: item.isNotNull()), items),
    )
    return revisions.select("revision", "saved_at", evaluate_once(entries=entries))


def get_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Parse the revisions and drop those that are invalid."""
    return parse_revisions(revisions).where(F.col("entries").isNotNull())


def explode_lexicon_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per entry with a non-empty pattern, as written, with its file ``position``."""
    other_columns = [name for name in parsed_df.columns if name != "entries"]
    return (
        parsed_df.select(
            *other_columns, F.posexplode("entries").alias("position", "entry")
        )
        .select(
            *other_columns,
            "position",
            "entry.category",
            "entry.pattern",
            "entry.severity",
        )
        .where(F.col("pattern") != "")
    )


def get_current_lexicon(revisions: DataFrame) -> DataFrame:
    """Return the entries of the latest valid revision, or no rows if there is none."""
    return explode_lexicon_entries(
        get_valid_revisions(revisions).orderBy(F.desc("revision")).limit(1)
    )
