"""Text encoding and decoding for byte-level BPE vocabularies with an end-of-word suffix.

Token ids are stored as binary values of little-endian uint32, the format trainers read.
Vocabularies are ``tokenizers`` files, and the results match that library's.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession

from textwarden.llm.arrays import RaggedArray, WordSpans, extract_substrings
from textwarden.llm.backtracking import BacktrackingEncoder
from textwarden.llm.corpus import with_struct_fields
from textwarden.llm.tasks import chunked_udf

TOKEN_DTYPE = np.dtype("<u4")
EncodingMethod = Literal["backtracking", "merging"]
PieceEncoder = Callable[[str], list[int]]

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SYMBOLS = {
    byte: 0x100 + rank
    for rank, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}))
}
# Added to a word's last code point, which makes the end-of-word marker part of the alphabet.
_WORD_END_OFFSET = 0x200
# Supported vocabularies apply NFC, collapse whitespace and lowercase, then pre-tokenize into
# contractions, runs of letters, single digits or runs of other symbols.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKENIZER_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LATIN_PIECE_PATTERN = re.compile("[a-zß-öø-ÿ]+")
# Caps the cache at about 75 MB of words and their token ids.
_MAX_KNOWN_WORDS = 500_000


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    vocabulary = model["vocab"]
    merges = model.get("merges", [])
    first_merged_id = len(vocabulary) - len(merges)
    pretokenizers = [(step["type"], step.get("pattern")) for step in steps]
    if not (
        model.get("end_of_word_suffix")
        and definition["decoder"] is None
        and (definition["normalizer"] or {}).get("normalizers") == _NORMALISERS
        and pretokenizers == [("Split", _PRETOKENIZER_PATTERN), ("ByteLevel", None)]
        and all(
            vocabulary.get("".join(pair)) == token_id
            for token_id, pair in enumerate(merges, first_merged_id)
        )
    ):
        raise ValueError(
            "expected a lower-casing, byte-level BPE with word ends and ids by rank"
        )


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_OFFSET)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split Latin words into their lowercased letters and trailing punctuation.

    The two are tokenized independently, so this avoids encoding every case and punctuation variant.
    Other words are left unchanged.
    """
    trimmed = pc.ascii_rtrim(words, string.punctuation)
    is_latin = pc.match_substring_regex(trimmed, _LATIN_WORD_PATTERN)
    stems = pc.if_else(is_latin, pc.utf8_lower(trimmed), words)
    word_bytes = RaggedArray.of(words)
    stem_ends = word_bytes.bounds[:-1] + pc.binary_length(stems).to_numpy()
    return stems, extract_substrings(
        word_bytes.values, stem_ends, word_bytes.bounds[1:]
    ).view(words.type)


def _build_backtracking_encoder(definition: dict) -> PieceEncoder:
    vocabulary = definition["model"]["vocab"]
    suffix = definition["model"]["end_of_word_suffix"]
    tokens = [
        _mark_word_end(token.removesuffix(suffix)) if token.endswith(suffix) else token
        for token in sorted(vocabulary, key=vocabulary.get)
    ]
    merges = [
        tuple(map(vocabulary.get, pair)) for pair in definition["model"]["merges"]
    ]
    encode = BacktrackingEncoder(tokens, merges).encode
    return lambda symbols: encode(_mark_word_end(symbols))


def _build_merging_encoder(definition: dict) -> PieceEncoder:
    tokenize = tokenizers.Tokenizer.from_str(json.dumps(definition)).model.tokenize
    return lambda symbols: [token.id for token in tokenize(symbols)]


_ENCODER_FACTORIES = {
    "backtracking": _build_backtracking_encoder,
    "merging": _build_merging_encoder,
}


class _WordEncodingCache(dict):
    """A cache of token ids by word that encodes the word on a cache miss."""

    def __init__(self, definition: dict, encode: PieceEncoder):
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        self._encode = encode
        self._special = {token["content"]: token["id"] for token in added_tokens}
        alternatives = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({alternatives or '(?!)'})").split
        # Normalise other scripts with ``tokenizers``, whose Unicode tables differ from Python's.
        empty_vocab_config = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = tokenizers.Tokenizer.from_str(
            json.dumps(definition | empty_vocab_config)
        )

    def _any_word(self, word: str) -> Iterator[int]:
        for part in self._around_special(word):
            if part in self._special:
                yield self._special[part]
                continue
            normalised = self._splitter.normalizer.normalize_str(part)
            for symbols, _ in self._splitter.pre_tokenizer.pre_tokenize_str(normalised):
                yield from self._encode(symbols)

    def __missing__(self, word: str) -> bytes:
        if not _LATIN_PIECE_PATTERN.fullmatch(word):
            ids = self._any_word(word)
        elif word.isascii():
            ids = self._encode(word)
        else:
            ids = self._encode(word.encode().decode("latin-1").translate(_BYTE_SYMBOLS))
        packed = array("I", ids).tobytes()
        # No eviction: frequent words appear early, so words first seen with a full cache are rare.
        if len(self) < _MAX_KNOWN_WORDS:
            self[word] = packed
        return packed


class Codec:
    """Encodes and decodes Arrow columns within a single process."""

    def __init__(self, definition: dict, method: EncodingMethod = "backtracking"):
        self._known = _WordEncodingCache(
            definition, _ENCODER_FACTORIES[method](definition)
        )
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        token_to_id = definition["model"]["vocab"] | added_tokens
        # The last row stays empty and is used for out-of-vocabulary ids.
        id_to_token = [""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            id_to_token[token_id] = f"{token} "
        self._spellings = RaggedArray.of(pa.array(id_to_token))

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.__getitem__, distinct_words)), pa.binary())
        return ids.take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids. No token spans whitespace, so words are deduplicated first."""
        words = WordSpans.of(RaggedArray.of(texts))
        dict_encoded = extract_substrings(
            words.data, words.starts, words.ends
        ).dictionary_encode()
        stems, punctuation = _split_trailing_punctuation(
            dict_encoded.dictionary.view(pa.large_string())
        )
        ids = pc.binary_join_element_wise(
            self._look_up(stems), self._look_up(punctuation), b""
        )
        ids_per_word = RaggedArray.of(
            ids.cast(pa.large_binary()).take(dict_encoded.indices), TOKEN_DTYPE
        )
        return RaggedArray(ids_per_word.values, ids_per_word.bounds[words.bounds])

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row to space-separated tokens, copied from one buffer via an offset table."""
        table = self._spellings
        indices = np.minimum(ids.values, len(self._spellings) - 1)
        tokens = RaggedArray.of(
            extract_substrings(
                table.values, table.bounds[indices], table.bounds[indices + 1]
            )
        )
        starts = tokens.bounds[ids.bounds[:-1]]
        ends = tokens.bounds[ids.bounds[1:]]
        return extract_substrings(tokens.values, starts, np.maximum(starts, ends - 1))


class Tokenizer:
    """A BPE tokenizer that reads a vocabulary file once and broadcasts it to all tasks.

    Both methods produce the same ids. Backtracking takes linear time on any word; merging uses the
    native ``tokenizers`` implementation, which is faster on short words.
    """

    def __init__(
        self, spark: SparkSession, path: str, method: EncodingMethod = "backtracking"
    ):
        definition = Path(path).read_text(encoding="utf-8")
        _validate_tokenizer_definition(json.loads(definition))
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})

        def get_codec() -> Codec:
            # Workers retain broadcast values between tasks, so the word cache is reused too.
            state = broadcast_state.value
            if "codec" not in state:
                state["codec"] = Codec(json.loads(state["definition"]), method)
            return state["codec"]

        self.codec: Callable[[], Codec] = get_codec

    def encode(self, text: Column | str) -> Column:
        """Encode the full text without adding start or end tokens. Null text yields no ids."""
        get_codec = self.codec
        return chunked_udf(lambda texts: get_codec().encode(texts).binary(), "binary")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens. Unknown ids are skipped; null yields no tokens."""
        get_codec = self.codec
        return chunked_udf(
            lambda rows: get_codec().decode(RaggedArray.of(rows, TOKEN_DTYPE)), "string"
        )(ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Add the token ``ids`` of each ``text`` and their ``decoded`` form, as seen by a model.

        Rows are processed independently and without truncation, so duplicates are preserved and
        empty input gives empty output. Null text is treated as an empty string. Existing ``ids``
        and ``decoded`` columns are overwritten.
        """
        get_codec = self.codec
        field_names = ["ids", "decoded"]

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids.binary(), get_codec().decode(ids)], field_names
            )

        result = chunked_udf(encode_and_decode, "ids binary, decoded string")("text")
        return with_struct_fields(documents, result, field_names)
