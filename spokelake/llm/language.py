"""Language identification that models every document as a mixture of languages.

Each language is a multinomial over hashed character n-grams. A document is split into units of a
few words, each assumed to be monolingual. Expectation-maximisation (EM) estimates the mixture
weights, and a language is selected for a document only if it raises the log-likelihood by more
than a penalty.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokelake.llm import arrays, runtime
from spokelake.llm.tables import with_struct_fields
from spokelake.sources.scratch import Scratch

UNDETERMINED = "und"

# The model uses 1 MB per language, on the driver and in every Python worker.
MAX_LANGUAGES = 256

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
_UNIT_WORDS = 3
_UNSEEN_SHARE = 0.01
# Lower bound on a unit's likelihood, relative to its most likely language. Limits the influence of
# outliers such as proper names or code snippets.
_UNIT_FLOOR = 1e-3
_TOLERANCE = 1e-3

_LETTER_TABLE = arrays.build_translation_table(string.ascii_lowercase)
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (columns) in each language (rows)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(training_df: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null in either column or without letters are ignored; rows are not deduplicated.
    Raises ``ValueError`` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled_df = training_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    partial_counts_df = runtime.map_batches(
        labelled_df, _count_ngrams, "lang string, bucket int, count double"
    )
    with Scratch(training_df.sparkSession, "languages") as scratch:
        counts_df = scratch.save(
            partial_counts_df.groupBy("lang", "bucket").agg(
                F.sum("count").alias("count")
            )
        )
        language_rows = (
            counts_df.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
        counts_table = counts_df.toArrow()
    languages = tuple(row.lang for row in language_rows)
    count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS))
    row_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[row_indices, counts_table["bucket"].to_numpy()] = counts_table[
        "count"
    ].to_numpy()
    discounted_probs = (
        (1 - _UNSEEN_SHARE) * count_matrix / count_matrix.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        languages,
        np.log(discounted_probs + _UNSEEN_SHARE / count_matrix.shape[1], dtype="f4"),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 6.0
) -> DataFrame:
    """Add language predictions for each row's full ``text``, replacing columns of the same names.

    ``languages`` lists the selected languages with their shares, sorted by descending share and
    then by name. ``lang_pred`` is the top language. ``score`` is its share, reduced when the text
    is too short to rule out the unselected languages. Each additional language must improve the
    log-likelihood by more than ``penalty`` nats plus half the logarithm of the number of units.

    If the text is null or has no letters, or the model has no languages, the result is ``und``,
    a score of 0 and an empty list.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def infer_languages(texts: pa.Array) -> pa.Array:
        return _identify_languages(texts, broadcast_model.value, penalty)

    return with_struct_fields(
        docs,
        runtime.make_text_udf(docs.sparkSession, infer_languages, _RESULT_SCHEMA)(
            "text"
        ),
    )


def _extract_letter_words(texts: pa.Array) -> arrays.WordBatch:
    """Return the words that contain a letter, lowercased and padded with a space on each side."""
    words = arrays.split_words(texts, _LETTER_TABLE)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_mask = has_letter[words.codes]
    space, separator = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(words.vocabulary), space, separator
    )
    return arrays.WordBatch(
        padded, words.codes[word_mask], arrays.sizes_to_offsets(word_mask)[words.bounds]
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of all n-grams and the n-gram count per word."""
    code_points, offsets = arrays.to_code_points(vocabulary)
    lengths = np.diff(offsets)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ np.roll(code_points, -shift)) * np.uint32(0x9E3779B1)
        yield (hashes >> (32 - _BUCKET_BITS))[remaining_chars > shift], np.maximum(
            lengths - shift, 0
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch, texts in runtime.iter_text_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            words = _extract_letter_words(
                texts.filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            bucket_counts = counts_by_language.setdefault(
                language, np.zeros(1 << _BUCKET_BITS)
            )
            for buckets, ngrams_per_word in _hash_ngrams(words.vocabulary):
                bucket_counts += np.bincount(
                    buckets, np.repeat(word_counts, ngrams_per_word), len(bucket_counts)
                )
            if len(counts_by_language) > MAX_LANGUAGES:
                yield from _flush_counts(counts_by_language)
    yield from _flush_counts(counts_by_language)


def _flush_counts(
    counts_by_language: dict[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    while counts_by_language:
        language, bucket_counts = counts_by_language.popitem()
        buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "count": bucket_counts[buckets]}
        )


def _compute_unit_likelihoods(
    words: arrays.WordBatch, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return relative likelihoods by language (rows) and unit (columns), and each text's unit count."""
    unit_counts = -(-words.sizes // _UNIT_WORDS)
    unit_starts = (
        np.repeat(words.bounds[:-1], unit_counts)
        + arrays.concat_ranges(0, unit_counts) * _UNIT_WORDS
    )
    unit_offsets = np.append(unit_starts, len(words.codes))
    ngrams = [
        (buckets, arrays.sizes_to_offsets(counts))
        for buckets, counts in _hash_ngrams(words.vocabulary)
    ]
    log_likelihoods = np.empty((len(model.languages), len(unit_starts)), np.float32)
    for lang_index, log_probs in enumerate(model.log_probabilities):
        word_log_probs = sum(
            arrays.segment_sums(log_probs[buckets], offsets)
            for buckets, offsets in ngrams
        )
        # N-grams of different lengths cover the same characters, so average their log-likelihoods.
        log_likelihoods[lang_index] = (
            arrays.segment_sums(word_log_probs[words.codes], unit_offsets)
            / _MAX_NGRAM_LENGTH
        )
    return (
        np.exp(log_likelihoods - log_likelihoods.max(axis=0)) + np.float32(_UNIT_FLOOR),
        unit_counts,
    )


class _MixtureEstimator:
    """Fits language mixture weights for a batch of texts. Every text must have at least one unit."""

    def __init__(self, likelihoods: np.ndarray, unit_counts: np.ndarray) -> None:
        self._likelihoods = likelihoods
        self._counts = unit_counts
        self._bounds = arrays.sizes_to_offsets(unit_counts)

    def select(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Greedily select each text's languages; return their shares and the selection's confidence."""
        monolingual_loglik = arrays.segment_sums(
            np.log(self._likelihoods), self._bounds, np.float64
        )
        text_indices = np.arange(len(self._counts))
        shares = np.zeros_like(monolingual_loglik)
        shares[monolingual_loglik.argmax(axis=0), text_indices] = 1
        best_loglik = monolingual_loglik.max(axis=0)
        relative_likelihoods = np.exp(monolingual_loglik - best_loglik)
        full_mixture_shares = self._fit(
            text_indices, np.ones(monolingual_loglik.shape, bool)
        )
        for _ in range(len(monolingual_loglik) - 1):
            language_mask = shares[:, text_indices] > 0
            candidate_languages = np.where(
                language_mask, -1, full_mixture_shares[:, text_indices]
            ).argmax(axis=0)
            language_mask[candidate_languages, np.arange(len(text_indices))] = True
            trial_shares = self._fit(text_indices, language_mask)
            joint, offsets = self._joint(text_indices, trial_shares)
            trial_loglik = arrays.segment_sums(
                np.log(joint.sum(axis=0)), offsets, np.float64
            )
            accepted = (
                trial_loglik - best_loglik[text_indices]
                > penalty + np.log(self._counts[text_indices]) / 2
            )
            text_indices = text_indices[accepted]
            shares[:, text_indices], best_loglik[text_indices] = (
                trial_shares[:, accepted],
                trial_loglik[accepted],
            )
        return shares, (relative_likelihoods * (shares > 0)).sum(
            axis=0
        ) / relative_likelihoods.sum(axis=0)

    def _fit(self, texts: np.ndarray, language_mask: np.ndarray) -> np.ndarray:
        """Run EM over the languages enabled in ``language_mask`` until each text's shares converge."""
        shares = language_mask / language_mask.sum(axis=0)
        active_indices = np.arange(len(texts))
        while len(active_indices):
            joint, offsets = self._joint(
                texts[active_indices], shares[:, active_indices]
            )
            updated_shares = arrays.segment_sums(
                joint / joint.sum(axis=0), offsets, np.float64
            ) / np.diff(offsets)
            max_delta = np.abs(updated_shares - shares[:, active_indices]).max(axis=0)
            shares[:, active_indices] = updated_shares
            active_indices = active_indices[max_delta > _TOLERANCE]
        return shares

    def _joint(
        self, texts: np.ndarray, shares: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self._counts[texts]
        unit_likelihoods = self._likelihoods.take(
            arrays.concat_ranges(self._bounds[texts], counts), axis=1
        )
        return unit_likelihoods * np.repeat(
            shares.astype("f4"), counts, axis=1
        ), arrays.sizes_to_offsets(counts)


def _identify_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    labels = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(texts), len(labels)))
    confidence = np.zeros(len(texts))
    if model.languages:
        likelihoods, unit_counts = _compute_unit_likelihoods(
            _extract_letter_words(texts), model
        )
        has_words = unit_counts > 0
        selected_shares, confidence[has_words] = _MixtureEstimator(
            likelihoods, unit_counts[has_words]
        ).select(penalty)
        shares[has_words, 1:] = selected_shares.T
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_selected = sorted_shares > 0
    entries = arrays.struct(
        lang=labels.take(order[is_selected]), share=sorted_shares[is_selected]
    )
    return arrays.struct(
        lang_pred=labels.take(order[:, 0]),
        score=np.minimum(sorted_shares[:, 0] * confidence, 1),
        languages=arrays.lists(
            entries, arrays.sizes_to_offsets(is_selected.sum(axis=1))
        ),
    )
