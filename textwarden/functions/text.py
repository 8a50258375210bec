"""Text expressions for tokenisation, word matching, tag normalisation and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of Unicode letters and numbers. Underscores and hyphens are separators.
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}]"
NON_WORD_CHAR_PATTERN = r"[^\p{L}\p{N}]"


def is_empty(text: Column | str) -> Column:
    """Check whether ``text`` is null or empty. Whitespace-only strings are not considered empty."""
    return F.coalesce(F.octet_length(text) == 0, F.lit(True))


def words(text: Column | str) -> Column:
    """Tokenise ``text`` into lowercase words, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD_CHAR_PATTERN}+"), 0)


def has_whole_word(text: Column | str, literal: Column | str) -> Column:
    """Check whether ``literal`` occurs in ``text`` with no adjacent letter or number."""
    escaped = F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
    # Starting the pattern with the literal speeds up the search. Java lookbehind counts UTF-16 code
    # units, and a letter may take two (a surrogate pair).
    pattern = F.format_string(
        f"%1$s(?!{_WORD_CHAR_PATTERN})(?<!{_WORD_CHAR_PATTERN}{{1,2}}%1$s)", escaped
    )
    return F.regexp_like(text, pattern)


def normalise_tags(tags: Column | str) -> Column:
    """Lowercase and deduplicate tags, dropping empty ones. Null input yields an empty array."""
    lowercase_tags = F.transform(F.coalesce(tags, F.array()), lambda tag: F.lower(tag))
    return F.array_distinct(F.filter(lowercase_tags, lambda tag: tag != ""))


def fingerprint(*columns: Column | str) -> Column:
    """Hash ``columns`` to a 32-byte digest for comparing rows without shuffling the full values.

    Nulls compare equal and differ from empty strings and arrays. Timestamps are hashed with
    microsecond precision.
    """
    json_options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), json_options), 256))
