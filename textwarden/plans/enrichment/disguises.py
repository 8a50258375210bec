"""Detect keywords that were obfuscated to evade literal matching.

A text contains an obfuscated keyword if it has the keyword's characters in order, where

- case, accents, invisible characters, and Cyrillic or full-width homoglyphs are normalised;
- a letter may be replaced by a similar-looking digit or symbol (leetspeak);
- spaces and punctuation may separate any two characters, and the keyword's own spaces, hyphens and
  underscores are optional, while its other symbols, as in ``c++``, are required;
- the match does not start or end inside a longer word.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textwarden.functions.evaluation import evaluate_once
from textwarden.functions.text import NON_WORD_CHAR_PATTERN
from textwarden.operators.joins import lookup_join
from textwarden.operators.matching import Matcher
from textwarden.schemas import LEXICON

# Cyrillic homoglyphs mapped to their Latin equivalents.
_CYRILLIC_TO_ASCII = dict(zip("аеіјкорсухѕ", "aeijkopcyxs"))
_FULL_WIDTH_TO_ASCII = {
    chr(code + 0xFEE0): chr(code) for code in range(ord("!"), ord("~") + 1)
}
_ACCENTED_TO_ASCII = {
    letter: plain
    for letter in map(chr, (*range(0xE0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}
_NORMALISATION_MAP = _CYRILLIC_TO_ASCII | _FULL_WIDTH_TO_ASCII | _ACCENTED_TO_ASCII
# Letters mapped to the digits and symbols that can replace them.
_LEET_SUBSTITUTIONS = {
    "a": "4@",
    "e": "3",
    "i": "1",
    "l": "1",
    "o": "0",
    "s": "5$",
    "t": "7",
}
_NOT_MID_WORD = r"(?!(?<=[\p{L}\p{N}])[\p{L}\p{N}])"


def normalise_text(text: Column | str) -> Column:
    """Lowercase text, strip accents and invisible characters, and map homoglyphs to ASCII."""
    stripped = F.regexp_replace(F.lower(text), r"[\p{M}\p{Cf}]", "")
    normalised = F.translate(
        stripped, "".join(_NORMALISATION_MAP), "".join(_NORMALISATION_MAP.values())
    )
    return F.replace(normalised, F.lit("ß"), F.lit("ss"))


def _skeleton(normalised: Column | str) -> Column:
    """Return the canonical form shared by all obfuscated variants of a text.

    Decodes leetspeak, maps ``l`` to ``i`` and removes non-word characters.
    """
    char_map = {
        symbol: letter
        for letter, symbols in _LEET_SUBSTITUTIONS.items()
        for symbol in symbols
    }
    char_map |= dict.fromkeys("1l", "i")
    decoded = F.translate(normalised, "".join(char_map), "".join(char_map.values()))
    return F.regexp_replace(decoded, f"{NON_WORD_CHAR_PATTERN}+", "")


def _build_obfuscation_regex(normalised_pattern: Column) -> Column:
    """Build a regex that matches every obfuscated variant of a pattern in normalised text."""
    substitutions = F.create_map(
        *(F.lit(part) for pair in _LEET_SUBSTITUTIONS.items() for part in pair)
    )

    def build_char_regex(character: Column, index: Column) -> Column:
        escaped = F.regexp_replace(character, r"\p{Punct}", r"\\$0")
        variants = F.concat_ws("", escaped, F.try_element_at(substitutions, character))
        separator = F.when(index > 0, F.format_string(r"[^\p{L}\p{N}@$%s]*+", escaped))
        return F.concat_ws("", separator, F.format_string("[%s]", variants))

    characters = F.regexp_extract_all(normalised_pattern, F.lit(r"[^\s\h_-]"), 0)
    boundary = F.lit(_NOT_MID_WORD)
    return F.concat_ws(
        "", boundary, F.transform(characters, build_char_regex), boundary
    )


def find_obfuscated_matches(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the lexicon entries that each document contains only in obfuscated form.

    A single search for all pattern skeletons (canonical forms) yields a few candidates, which are
    then verified by regex. Symbol-only patterns have an empty skeleton and are skipped.
    """
    normalised_pattern = normalise_text("pattern")
    entries = (
        lexicon.select(*LEXICON.names)
        .distinct()
        .withColumns(
            {
                "as_written": F.col("pattern"),
                "pattern": _skeleton(normalised_pattern),
                "expression": _build_obfuscation_regex(normalised_pattern),
            }
        )
    )
    texts = documents.select(
        "id", "source", "content", evaluate_once(plain=normalise_text("content"))
    )
    annotated = Matcher(entries).annotate(texts, _skeleton("plain"))
    candidates = annotated.select(
        *texts.columns, F.inline("matches").alias(*LEXICON.names)
    )
    is_literal = F.contains(F.lower("content"), F.lower("as_written"))
    return (
        lookup_join(candidates, entries, LEXICON.names, "inner")
        .where(~is_literal & F.regexp_like("plain", "expression"))
        .select(
            "id", "source", "category", F.col("as_written").alias("keyword"), "severity"
        )
    )
