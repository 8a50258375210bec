"""Language identification for documents that may mix several languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014). Each language is modelled as a distribution over byte n-grams, and each document
as a mixture of languages, with one language per short segment. Expectation-maximisation (EM)
estimates the mixture weights, and an additional language is selected only if it improves the
log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.llm.arrays import SPACE, RaggedArray, sizes_to_offsets, concat_ranges
from textwarden.llm.corpus import with_struct_fields
from textwarden.llm.tasks import chunked_udf, map_batches, text_chunks

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 4)
_BUCKET_BITS = 17
# Sentinel bucket for n-grams that would extend past the end of a text.
_NO_NGRAM_BUCKET = 2**_BUCKET_BITS
_HASH_MULTIPLIER = 0x9E3779B1
# Each language adds 0.5 MB to the model.
_MAX_LANGUAGES = 256
# Smooth each language with the average distribution so that an unseen n-gram cannot rule it out.
_BACKGROUND_SHARE = 0.01
_SEGMENT_BYTES = 32
# Cap one segment's evidence against a language, since the segment may be a name or a quotation.
_MAX_SEGMENT_EVIDENCE = 12.0
_MAX_EM_ITERATIONS = 30
_EM_TOLERANCE = 1e-3
_RESULT_FIELDS = ["lang_pred", "score", "languages"]
_RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)


def _normalise_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase and space-pad texts, collapsing each run of ASCII non-letters to one space."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    letters = RaggedArray.of(padded.fill_null(" ")).translated(_LETTERS_ONLY_TABLE)
    is_letter = letters.values != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[letters.bounds[:-1]] = True
    return letters.where(keep_mask)


def _hash_ngrams(normalised: RaggedArray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash bucket of the n-gram starting at each byte."""
    padded = np.append(normalised.values, np.zeros(4, np.uint8))
    four_grams = np.ndarray(len(normalised.values), "<u4", padded, strides=(1,)).copy()
    for order in _NGRAM_ORDERS:
        ngrams = four_grams & 2 ** (8 * order) - 1
        buckets = (ngrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS).astype(np.intp)
        tail_sizes = np.minimum(normalised.sizes, order - 1)
        buckets[concat_ranges(normalised.bounds[1:] - tail_sizes, tail_sizes)] = (
            _NO_NGRAM_BUCKET
        )
        yield buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts = defaultdict(lambda: np.zeros(_NO_NGRAM_BUCKET + 1, np.int64))
    for chunk in text_chunks(batches):
        for language in chunk["language"].unique().to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["language"], language))
            for buckets in _hash_ngrams(_normalise_texts(texts)):
                counts[language] += np.bincount(buckets, minlength=_NO_NGRAM_BUCKET + 1)
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts[:_NO_NGRAM_BUCKET])
        yield [
            language * _NO_NGRAM_BUCKET + nonzero_buckets,
            bucket_counts[nonzero_buckets],
        ]


def fit_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture weights over its ``allowed`` languages and its log-likelihood.

    ``likelihoods`` has one row per language and one column per segment, and ``offsets`` delimits
    each document's segments. Documents with no allowed language are skipped. EM convergence is
    checked per document, so results do not depend on the rest of the batch.
    """
    weights = allowed / np.maximum(allowed.sum(axis=0), 1)
    log_likelihood = np.full(allowed.shape[1], -np.inf)
    active = np.flatnonzero(allowed.any(axis=0))
    for _ in range(_MAX_EM_ITERATIONS):
        if len(active) == 0:
            break
        sizes = np.diff(offsets)[active]
        starts = sizes_to_offsets(sizes)[:-1]
        previous = weights[:, active]
        joint = likelihoods.take(
            concat_ranges(offsets[active], sizes), axis=1
        ) * previous.repeat(sizes, 1)
        marginal = joint.sum(axis=0)
        log_likelihood[active] = np.add.reduceat(np.log(marginal), starts)
        weights[:, active] = np.add.reduceat(joint / marginal, starts, axis=1) / sizes
        active = active[
            np.abs(weights[:, active] - previous).max(axis=0) > _EM_TOLERANCE
        ]
    return weights, log_likelihood


def select_languages(
    evidence: np.ndarray, offsets: np.ndarray, log_priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each document's languages and return their mixture weights.

    Selection starts with the most probable single language. Other languages are tried in descending
    order of their weight in the full mixture, provided it amounts to at least half a segment. A
    candidate is accepted if its log-likelihood gain exceeds the length-adjusted ``penalty``.
    """
    likelihoods = np.exp(evidence)
    segment_counts = np.diff(offsets)
    doc_evidence = np.add.reduceat(evidence, offsets[:-1], axis=1)
    doc_indices = np.arange(len(segment_counts))
    initial_language = (doc_evidence + log_priors[:, None]).argmax(axis=0)
    weights = np.zeros_like(doc_evidence)
    best_log_likelihood = doc_evidence[initial_language, doc_indices]
    weights[initial_language, doc_indices] = 1
    candidate_weights, _ = fit_mixtures(
        likelihoods, offsets, np.ones(doc_evidence.shape, bool)
    )
    candidate_weights[initial_language, doc_indices] = 0
    # As in the Bayesian information criterion, an extra parameter costs more in a longer document.
    cost = penalty + np.log(segment_counts) / 2
    while (
        has_candidate := candidate_weights.max(axis=0) * segment_counts >= 0.5
    ).any():
        candidate = candidate_weights.argmax(axis=0)
        allowed = weights > 0
        allowed[candidate, doc_indices], candidate_weights[candidate, doc_indices] = (
            True,
            0,
        )
        trial_weights, log_likelihood = fit_mixtures(
            likelihoods, offsets, allowed & has_candidate
        )
        improved = log_likelihood - cost > best_log_likelihood
        weights[:, improved], best_log_likelihood[improved] = (
            trial_weights[:, improved],
            log_likelihood[improved],
        )
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """The log prior and n-gram log-probabilities of each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def _evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods relative to each segment's maximum, and per-text segment offsets."""
        normalised = _normalise_texts(texts)
        counts = np.maximum(normalised.sizes // _SEGMENT_BYTES, 1)
        starts = np.repeat(
            normalised.bounds[:-1], counts
        ) + _SEGMENT_BYTES * concat_ranges(0, counts)
        evidence = np.zeros((len(self.languages), len(starts)))
        for buckets in _hash_ngrams(normalised):
            for segment_sums, log_probs in zip(evidence, self.log_probabilities):
                segment_sums += np.add.reduceat(
                    log_probs.take(buckets, mode="clip"), starts
                )
        # All n-gram orders cover the same bytes, so average them to avoid double counting.
        evidence = (evidence - evidence.max(axis=0)) / len(_NGRAM_ORDERS)
        return np.maximum(evidence, -_MAX_SEGMENT_EVIDENCE), sizes_to_offsets(counts)

    def identify(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        """Return each text's primary language, its share, and all its languages by descending share."""
        # Column 0 represents UNDETERMINED, which ranks first only when all shares are zero.
        shares = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            shares[:, 1:] = select_languages(
                *self._evidence(texts), self.log_priors, penalty
            ).T
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        shares = shares.clip(0, 1) * has_letter.to_numpy(zero_copy_only=False)[:, None]

        labels = pa.array([UNDETERMINED, *self.languages])
        order = np.argsort(-shares, kind="stable")
        shares = np.take_along_axis(shares, order, axis=1)
        present = shares > 0
        components = pa.record_batch(
            {"lang": labels.take(order[present]), "share": shares[present]}
        )
        mixtures = pa.ListArray.from_arrays(
            sizes_to_offsets(present.sum(axis=1)), components.to_struct_array()
        )
        primary = labels.take(order[:, 0]), shares[:, 0]
        return pa.StructArray.from_arrays([*primary, mixtures], _RESULT_FIELDS)


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null in either column are skipped. Counts are pre-aggregated within each task, and
    only the fixed-size totals are collected to the driver.
    """
    training_df = labelled_df.select("lang", "text").dropna()
    lang_counts = sorted(
        training_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"there are more than {_MAX_LANGUAGES} languages")
    languages = [row["lang"] for row in lang_counts]
    doc_counts = np.array([row[1] for row in lang_counts])

    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    indexed_df = training_df.select(language_index.alias("language"), "text")
    partial_counts_df = map_batches(indexed_df, _count_ngrams, "cell int, count long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _NO_NGRAM_BUCKET))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = frequencies.sum(axis=0) / max(len(languages), 1) + 1 / _NO_NGRAM_BUCKET
    smoothed = np.log(
        (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background
    )
    log_probabilities = np.pad(smoothed, ((0, 0), (0, 1))).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add ``languages``, the primary language ``lang_pred`` and its ``score`` for each full ``text``.

    The score is the primary language's share. ``penalty`` is the log-likelihood gain required for
    each additional language. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken by language name. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    result = chunked_udf(lambda texts: model.identify(texts, penalty), _RESULT_SCHEMA)(
        "text"
    )
    return with_struct_fields(documents, result, _RESULT_FIELDS)
