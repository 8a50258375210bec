"""Match lexicon patterns against texts.

A pattern matches if it is a literal substring of the text after both are lower-cased; there are no
wildcards or word boundaries. Overlapping patterns match independently, and repeated occurrences of
a pattern produce a single match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from textwarden.operators.anchor_join import AnchorJoin
from textwarden.operators.automaton import BroadcastAutomaton, Entry
from textwarden.schemas import MATCH_FIELDS


@dataclass(frozen=True)
class BroadcastLimits:
    """Size limits for broadcasting a lexicon. Larger lexicons use a join, with the same result.

    The defaults keep the automaton below about 250 MB per Python worker.
    """

    entries: int = 200_000
    characters: int = 6_000_000


def usable_entries(lexicon: DataFrame) -> DataFrame:
    """Drop entries with a null or empty ``pattern`` and rename the column to ``keyword``.

    Empty patterns are excluded because they would match every text.
    """
    return lexicon.where(F.col("pattern") != "").withColumnRenamed("pattern", "keyword")


def distinct_keywords(lexicon: DataFrame) -> DataFrame:
    """Return the distinct keywords in their original case, ignoring category and severity."""
    return usable_entries(lexicon).select("keyword").distinct()


def _nulls_first_key(row: Row) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _collect_if_within_limits(
    entries: DataFrame, limits: BroadcastLimits
) -> list[Entry] | None:
    lengths = entries.select(F.length(F.concat_ws("", *MATCH_FIELDS))).head(
        limits.entries + 1
    )
    if (
        len(lengths) > limits.entries
        or sum(row[0] for row in lengths) > limits.characters
    ):
        return None
    rows = entries.withColumn("needle", F.lower("keyword")).collect()
    return [row[1:] for row in sorted(set(rows), key=_nulls_first_key)]


class Matcher:
    """Matches texts against a lexicon of ``category``, ``pattern`` and ``severity``.

    The lexicon is read once, at construction, and its size determines the matching method. Both
    methods return matches as an array column, so document-level results need no grouping by id.

    By default, entries are deduplicated and matches are sorted by category, keyword and severity.
    If ``order_by`` names a column of entry sequence numbers, matches follow that order and
    duplicates are preserved.

    Set ``space_delimited`` if every pattern is one or more words with a leading and a trailing
    space. This makes the join much cheaper.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        *,
        order_by: str | None = None,
        space_delimited: bool = False,
        limits: BroadcastLimits = BroadcastLimits(),
    ):
        rank = F.col(order_by) if order_by else F.lit(0)
        entries = usable_entries(lexicon).select(rank.alias("rank"), *MATCH_FIELDS)
        collected_entries = _collect_if_within_limits(entries, limits)
        if collected_entries is None:
            self._method = AnchorJoin(entries, by_words=space_delimited)
        else:
            self._method = BroadcastAutomaton(lexicon.sparkSession, collected_entries)

    @property
    def method(self) -> str:
        """The method in use: ``automaton``, which needs no shuffle, or ``join``."""
        return self._method.name

    def release(self) -> None:
        """Free the broadcast lexicon. Results from this matcher can't be computed afterwards."""
        if isinstance(self._method, BroadcastAutomaton):
            self._method.release()

    def annotate(self, df: DataFrame, text: Column | str = "content") -> DataFrame:
        """Add a non-null ``matches`` array with the entries found in ``text``."""
        return self._method.annotate(df, F.col(text) if isinstance(text, str) else text)

    def flag(self, df: DataFrame, text: Column | str = "content") -> DataFrame:
        """Add a ``flagged`` column indicating whether the text contains any keyword."""
        annotated = self.annotate(df, text)
        return annotated.withColumn("flagged", F.size("matches") > 0).drop("matches")

    def flagged(self, df: DataFrame) -> DataFrame:
        """Return the rows whose content contains any keyword."""
        return self.flag(df).where("flagged").drop("flagged")

    def with_keywords(self, df: DataFrame) -> DataFrame:
        """Add a ``keywords`` array with the distinct keywords in the content, sorted ascending."""
        keywords = F.sort_array(F.array_distinct("matches.keyword"))
        return self.annotate(df).withColumn("keywords", keywords).drop("matches")

    def match(self, df: DataFrame, *, keep_benign: bool = False) -> DataFrame:
        """Return one row per match, with its ``category``, ``keyword`` and ``severity``.

        With ``keep_benign``, each unmatched row is kept once, with nulls in these columns.
        """
        unnest = F.inline_outer if keep_benign else F.inline
        return self.annotate(df).select(*df.columns, unnest("matches"))
