"""Entry points for running batch enrichment on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textwarden.operators.matching import Matcher
from textwarden.plans.enrichment import disguises, edits, enriched_table, occurrences
from textwarden.schemas import MATCH_FIELDS
from textwarden.sources.inputs import InputTables
from textwarden.sources.lexicon_files import get_current_lexicon, get_valid_revisions
from textwarden.sources.warehouse import Warehouse


def match_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and matching lexicon entry."""
    inputs = InputTables(spark, data_dir)
    return enriched_table.enrich(
        inputs.read("text_table"), inputs.matcher(), keep_benign=False
    )


def enrich_with_benign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enriched table, including a row for each benign document, and return it."""
    inputs = InputTables(spark, data_dir)
    table = Warehouse.scratch(spark).enriched
    return enriched_table.backfill(inputs.read("text_table"), inputs.matcher(), table)


def threat_match_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matches as an array, in lexicon file order."""
    inputs = InputTables(spark, data_dir)
    matcher = Matcher(
        get_current_lexicon(inputs.read("mapping_files")), order_by="position"
    )
    annotated = matcher.annotate(inputs.read("text_table"))
    return annotated.select("id", F.col("matches").alias("threat_matches"))


def match_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents against the watchlist's thousands of hosts, handles and names."""
    inputs = InputTables(spark, data_dir)
    matches = inputs.matcher("watchlist").match(inputs.read("text_table"))
    return matches.select("id", "source", *MATCH_FIELDS)


def match_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each match occurs as a whole word or only inside longer words."""
    inputs = InputTables(spark, data_dir)
    return occurrences.whole_word_matches(
        inputs.read_spread("text_table"), inputs.matcher()
    )


def match_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the title, summary, tags and content, and flag which fields contain each match."""
    inputs = InputTables(spark, data_dir)
    return occurrences.field_matches(inputs.read("text_table"), inputs.matcher())


def match_disguised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that evade literal matching through unusual spacing, accents or homoglyphs.

    Searches both stored documents and texts reported by readers.
    """
    inputs = InputTables(spark, data_dir)
    documents = inputs.read_spread("text_table").union(
        inputs.read_spread("reported_texts")
    )
    return disguises.find_obfuscated_matches(documents, inputs.read("threat_mapping"))


def match_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every keyword occurrence with its surrounding text for quick review."""
    inputs = InputTables(spark, data_dir)
    return occurrences.extract_snippets(inputs.read("text_table"), inputs.matcher())


def merge_enriched_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the text table's matches, upsert matches from all deliveries, and return the table."""
    inputs = InputTables(spark, data_dir)
    table = Warehouse.scratch(spark).matches
    matcher = inputs.matcher()
    table.copy_from(
        enriched_table.enrich(inputs.read("text_table"), matcher, keep_benign=False)
    )
    enriched_table.merge_matches(inputs.read("raw_records"), matcher, table)
    return table.read()


def threat_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document edits that added or removed a keyword."""
    inputs = InputTables(spark, data_dir)
    stored = inputs.read("text_table")
    raw_records = inputs.read("raw_records")
    return edits.keyword_edits(stored, raw_records, inputs.matcher())


def rescan_after_mapping_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update an enriched table to the latest lexicon and return the added and removed matches."""
    inputs = InputTables(spark, data_dir)
    table = Warehouse.scratch(spark).enriched
    old_lexicon = inputs.read("threat_mapping")
    revisions = inputs.read("mapping_files")
    new_lexicon = (
        old_lexicon
        if get_valid_revisions(revisions).isEmpty()
        else get_current_lexicon(revisions)
    )
    enriched_table.backfill(inputs.read("text_table"), Matcher(old_lexicon), table)
    return enriched_table.rescan(table, old_lexicon, new_lexicon)
