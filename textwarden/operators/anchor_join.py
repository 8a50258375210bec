"""Join-based keyword matching for lexicons that are too large to broadcast."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.functions.evaluation import bind, evaluate_once
from textwarden.operators.dedupe import first_per_key
from textwarden.operators.joins import lookup_join, prefilter_by_keys
from textwarden.schemas import MATCH_FIELDS
from textwarden.scratch import materialise

_ANCHOR_BYTES = 8
# Single words aren't selective enough: vocabulary is limited, so the number of entries per anchor
# would grow with the lexicon.
_ANCHOR_WORDS = 3


def _to_bytes(text: Column) -> Column:
    return text.cast("binary")


def _word_hashes(text: Column) -> Column:
    """Split the text on spaces and hash each non-empty token, preserving order."""
    return F.transform(
        F.array_remove(F.split(text, " "), ""), lambda word: F.xxhash64(word)
    )


class _AnchorTokenizer(NamedTuple):
    """Tokenization strategy for building anchors of up to ``most`` tokens."""

    of: Callable[[Column], Column]
    size: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]
    most: int

    def runs(self, text: Column, *widths: Column) -> Column:
        """Return the distinct hashes of the text's n-grams for each n in ``widths``."""

        def hash_ngrams(tokens: Column, width: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(self.size(tokens) - width + 1, F.lit(1))
            )
            return F.transform(
                starts, lambda start: F.xxhash64(self.cut(tokens, start, width))
            )

        def hash_all_ngrams(tokens: Column) -> Column:
            return F.concat(*(hash_ngrams(tokens, width) for width in widths))

        return F.array_distinct(bind(self.of(text), hash_all_ngrams))


_BYTE_TOKENIZER = _AnchorTokenizer(_to_bytes, F.length, F.substring, _ANCHOR_BYTES)
_WORD_TOKENIZER = _AnchorTokenizer(_word_hashes, F.size, F.slice, _ANCHOR_WORDS)


def _confirmed(text: Column, candidates: Column) -> Column:
    """Return the ``entry`` of each candidate whose keyword occurs in the text, both lower-cased."""

    def filter_matches(lowered: Column) -> Column:
        return F.filter(
            candidates["entry"],
            lambda entry: lowered.contains(F.lower(entry["keyword"])),
        )

    return bind(F.lower(text), filter_matches)


class AnchorJoin:
    """Matches texts to lexicon entries with a shuffle join. Entries are ordered by ``rank``.

    Each entry is indexed by its anchor: the byte n-gram of its keyword that is least frequent in
    the lexicon. A text can only match entries whose anchor it contains, so joining on the anchor
    yields candidates, which are then verified with a substring check.

    With ``by_words``, anchors are word n-grams, of which a text has far fewer. A keyword of up to
    three words is then its own anchor and joins only to texts containing that word sequence.
    """

    name = "join"

    def __init__(self, entries: DataFrame, by_words: bool = False):
        keyword = F.lower("keyword")
        tokenizer = _WORD_TOKENIZER if by_words else _BYTE_TOKENIZER
        width = F.least(tokenizer.size(tokenizer.of(keyword)), F.lit(tokenizer.most))
        widths = entries.agg(F.collect_set(width)).first()[0] or [tokenizer.most]
        self._anchors_in = lambda text: tokenizer.runs(text, *map(F.lit, widths))

        candidate = F.struct("rank", F.struct(*MATCH_FIELDS).alias("entry")).alias(
            "candidate"
        )
        ngrams = entries.select(
            candidate, F.explode(tokenizer.runs(keyword, width)).alias("anchor")
        )
        with_counts = lookup_join(ngrams, ngrams.groupBy("anchor").count(), ["anchor"])
        self._anchored = materialise(
            first_per_key(with_counts, ["candidate"], ["count", "anchor"])
        )

    def annotate(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add a ``matches`` column with the entries found in ``text``, ordered by rank."""
        # Hash collisions are harmless: they only add candidates, which are verified afterwards.
        keyed = rows.withColumn("_text", F.xxhash64(text))
        anchors = keyed.select(
            "_text", F.explode(self._anchors_in(F.lower(text))).alias("anchor")
        )
        # Force a sort-merge join: Spark estimates exploded rows at the size of their source and
        # might broadcast them.
        candidates = (
            prefilter_by_keys(anchors, self._anchored, ["anchor"])
            .join(self._anchored.hint("merge"), "anchor")
            # Each task has few candidates per text, so map-side aggregation would only spill.
            .repartition("_text")
            .groupBy("_text")
            .agg(F.sort_array(F.collect_set("candidate")).alias("_candidates"))
        )
        matches = F.coalesce(_confirmed(text, F.col("_candidates")), F.array())
        return lookup_join(keyed, candidates, ["_text"]).select(
            *rows.columns, evaluate_once(matches=matches)
        )
