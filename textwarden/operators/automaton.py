"""Shuffle-free keyword matching for lexicons that are small enough to broadcast."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from textwarden.functions.evaluation import evaluate_once
from textwarden.schemas import MATCH, MATCH_FIELDS

# (category, keyword, severity, keyword lower-cased by Spark)
Entry = tuple[str, str, str | None, str]

# At two to three times this size, the regex exceeds RE2's memory budget and runs 30 times slower.
_MAX_PREFILTER_BYTES = 5_000


def build_prefilter_pattern(keywords: Iterable[str]) -> str:
    """Build a regex that matches every text containing a keyword, allowing false positives.

    If the pattern exceeds the size limit, return the empty pattern, which matches every text.
    """
    pattern = "|".join(map(re.escape, sorted(keywords)))
    return pattern if len(pattern.encode()) <= _MAX_PREFILTER_BYTES else ""


class BroadcastAutomaton:
    """Finds all entries in one pass over each text using an Aho-Corasick automaton.

    Most texts contain no keyword. An Arrow regex prefilter discards those in native code, so only
    the remaining texts are converted to Python strings. This outperforms Spark's ``contains`` even
    for two keywords, and the cost barely grows with lexicon size. Lower-casing is done in Spark,
    whose Unicode tables may differ from Python's.
    """

    name = "automaton"

    def __init__(self, spark: SparkSession, entries: Sequence[Entry]):
        indices_by_keyword = defaultdict(list)
        for index, (*_, keyword) in enumerate(entries):
            indices_by_keyword[keyword].append(index)
        automaton = ahocorasick.Automaton()
        for keyword, indices in indices_by_keyword.items():
            automaton.add_word(keyword, indices)
        automaton.make_automaton()

        prefilter_pattern = build_prefilter_pattern(indices_by_keyword)
        entry_type = pa.struct([(name, pa.string()) for name in MATCH_FIELDS])
        original_entries = pa.array([entry[:-1] for entry in entries], entry_type)
        broadcast = self._shared = spark.sparkContext.broadcast(
            (automaton, original_entries)
        )

        @F.arrow_udf(ArrayType(MATCH))
        def find_entries(texts: pa.Array) -> pa.Array:
            searcher, all_entries = broadcast.value

            def find_entry_indices(text: bytes) -> list[int]:
                hits = searcher.iter(text.decode(errors="replace")) if searcher else ()
                return sorted({index for _, indices in hits for index in indices})

            candidate_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter_pattern)
            )
            candidates = (
                texts.take(candidate_indices)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            matches = list(map(find_entry_indices, candidates))
            match_counts = np.zeros(len(texts), np.int32)
            match_counts[candidate_indices.to_numpy()] = list(map(len, matches))
            offsets = pa.array(np.append(0, match_counts.cumsum()), pa.int32())
            entry_indices = pa.array(chain.from_iterable(matches), pa.int32())
            return pa.ListArray.from_arrays(offsets, all_entries.take(entry_indices))

        self._find_entries = find_entries

    def annotate(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add a ``matches`` column with the entries found in ``text``, preserving entry order."""
        return rows.select(
            "*", evaluate_once(matches=self._find_entries(F.lower(text)))
        )

    def release(self) -> None:
        """Destroy the broadcast variable, freeing all copies of the automaton."""
        self._shared.destroy()
