"""Toxicity scoring with multiple-instance learning: document labels, sentence-level scores.

A sentence is toxic with probability ``sigmoid(bias + the weights of its words and word stems)``.
Sentence probabilities are combined into a document score with a noisy-OR, whose leak term covers
toxicity that no sentence explains. Training on document labels attributes the weight to the
offending sentences, so they can be reported.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, pmod, size, xxhash64

from spokelake.llm import arrays, runtime
from spokelake.llm.noisy_or import Bags, fit_noisy_or, softplus
from spokelake.llm.tables import to_binary_labels, lookup, with_struct_fields
from spokelake.sources.scratch import Scratch

_WORD_BYTE_TABLE = arrays.build_translation_table(
    string.ascii_lowercase + string.digits
)
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# A candidate term must multiply a document's odds of being toxic by at least this factor.
_MIN_ODDS_RATIO = 4

_RESULT_SCHEMA = (
    "score double, predicted int, n_sentences long,"
    " offending array<struct<start: long, sentence: string, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights (for words, or stems ending in ``*``) and two intercepts, as logits."""

    weights: dict[str, float]
    sentence_bias: float
    leak: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_terms: int = 20_000,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Train on the documents that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The ``max_terms`` terms most strongly associated with toxicity are selected from all labelled
    documents. Weights are then fitted on the driver, using a hash-based sample capped at roughly
    ``max_entries`` entries: one per document and one per (sentence, selected term) pair.

    Null labels are ignored and conflicting labels resolve to toxic. Unless both classes are
    present, the model has no terms and gives every text about the same score.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        label_lookup = lookup(to_binary_labels(labels, "toxic"), scratch)
        examples, label_metrics = scratch.save_measured(
            docs.select("doc_id", "text").join(label_lookup, "doc_id"),
            rate=avg(col("label").cast("int")),
        )
        terms = _select_predictive_terms(examples, label_metrics["rate"], max_terms)

        def find_terms(texts: pa.Array) -> pa.Array:
            return _find_terms(texts, pa.array(terms, pa.large_string()))

        schema = "n_sentences long, sentences array<long>, terms array<long>"
        term_matches = runtime.make_text_udf(docs.sparkSession, find_terms, schema)(
            "text"
        )
        bags = with_struct_fields(examples, term_matches).drop("text")
        bags, bag_metrics = scratch.save_measured(
            bags, entries=F.sum(1 + size("terms"))
        )
        fraction = max_entries / (bag_metrics["entries"] or 1)
        sample = bags.filter(
            pmod(xxhash64("doc_id"), lit(1 << 40)) < fraction * (1 << 40)
        )
        weights, bias, leak = fit_noisy_or(
            _to_bags(sample.distinct().toArrow()), len(terms)
        )
    positive_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    return ToxicityModel(positive_weights, bias, leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add toxicity columns for each row's full ``text``, replacing columns with the same names.

    ``score`` is between 0 and 1, and ``predicted`` is 1 when it is at least ``threshold``.
    ``offending`` lists the sentences that reach the threshold individually, falling back to the
    highest-scoring sentence of a document predicted toxic. ``start`` is a zero-based character
    offset. Sentences end at a newline, or at a space after ``.``, ``!`` or ``?``. Null texts and
    texts without words score the leak probability.
    """

    def score_sentences(texts: pa.Array) -> pa.Array:
        return _score_texts(texts, model, threshold)

    return with_struct_fields(
        docs,
        runtime.make_text_udf(docs.sparkSession, score_sentences, _RESULT_SCHEMA)(
            "text"
        ),
    )


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat sentence array and each text's offsets into it."""
    data, text_offsets = arrays.to_bytes(texts)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:] = data == ord("\n")
    is_start[2:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    return arrays.from_utf8_bytes(data, offsets), np.searchsorted(offsets, text_offsets)


def _iter_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the lowercased words, then their stems of each length (null if a word is too short)."""
    words = pc.utf8_lower(vocabulary)
    yield words
    lengths = pc.utf8_length(words)
    wildcard, separator = (pa.scalar(text, pa.large_string()) for text in ("*", ""))
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        stems = pc.binary_join_element_wise(prefixes, wildcard, separator)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in runtime.iter_text_batches(batches):
        words = arrays.split_words(texts, _WORD_BYTE_TABLE)
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        word_docs, codes = arrays.distinct_pairs(
            arrays.group_indices(words.sizes), words.codes
        )
        for terms in _iter_terms(words.vocabulary):
            encoded = terms.dictionary_encode(null_encoding="encode")
            doc_idx, term_idx = arrays.distinct_pairs(
                word_docs, encoded.indices.to_numpy()[codes]
            )
            n_terms = len(encoded.dictionary)
            toxic = np.bincount(term_idx[is_toxic[doc_idx]], minlength=n_terms)
            clean = np.bincount(term_idx, minlength=n_terms) - toxic
            names = encoded.dictionary.cast(pa.string())
            yield pa.record_batch(
                {"term": names, "toxic": toxic, "clean": clean}
            ).drop_null()


def _select_predictive_terms(
    examples: DataFrame, base_rate: float | None, max_terms: int
) -> list[str]:
    """Return terms with a toxic rate well above the base rate, ranked by log-likelihood ratio."""
    if base_rate in (None, 0, 1):
        return []
    schema = "term string, toxic long, clean long"
    partial_counts = runtime.map_batches(
        examples.select("label", "text"), _count_terms, schema
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    term_rate = (toxic + base_rate) / (toxic + clean + 1)
    llr = toxic * log(term_rate / base_rate) + clean * log(
        (1 - term_rate) / (1 - base_rate)
    )
    is_predictive = (toxic > 1) & (
        toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * clean * base_rate
    )
    top_terms = (
        counts.filter(is_predictive).orderBy(llr.desc(), "term").limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _find_terms(texts: pa.Array, selected_terms: pa.Array) -> pa.Array:
    """Return each text's count of sentences containing words and its (sentence, term) matches."""
    sentences, text_offsets = _split_sentences(texts)
    words = arrays.split_words(sentences, _WORD_BYTE_TABLE)
    sentence_idx, term_idx = _find_occurrences(words, selected_terms)
    entry_offsets = np.searchsorted(sentence_idx, text_offsets)
    local_sentence_idx = sentence_idx - np.repeat(
        text_offsets[:-1], np.diff(entry_offsets)
    )
    return arrays.struct(
        n_sentences=arrays.segment_sums(words.sizes > 0, text_offsets, np.int64),
        sentences=arrays.lists(local_sentence_idx, entry_offsets),
        terms=arrays.lists(term_idx, entry_offsets),
    )


def _find_occurrences(
    words: arrays.WordBatch, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, term index) pairs for occurrences of ``terms``."""
    indices = [
        pc.index_in(forms, terms).fill_null(-1)
        for forms in _iter_terms(words.vocabulary)
    ]
    terms_by_word = np.column_stack([index.to_numpy() for index in indices])
    positions = np.flatnonzero((terms_by_word >= 0).any(axis=1)[words.codes])
    matches = terms_by_word[words.codes[positions]]
    sentence_idx = np.searchsorted(words.bounds, positions, "right") - 1
    return arrays.distinct_pairs(
        sentence_idx[np.nonzero(matches >= 0)[0]], matches[matches >= 0]
    )


def _to_bags(sample: pa.Table) -> Bags:
    sample = sample.sort_by("doc_id")
    doc_idx = arrays.group_indices(pc.list_value_length(sample["terms"]).to_numpy())
    is_start = arrays.mark_run_starts(
        doc_idx, pc.list_flatten(sample["sentences"]).to_numpy()
    )
    return Bags(
        positive=sample["label"].to_numpy().astype(bool),
        sizes=sample["n_sentences"].to_numpy(),
        instance_bags=doc_idx[is_start],
        entry_instances=np.cumsum(is_start) - 1,
        entry_features=pc.list_flatten(sample["terms"]).to_numpy(),
    )


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences, text_offsets = _split_sentences(texts)
    words = arrays.split_words(sentences, _WORD_BYTE_TABLE)
    sentence_idx, terms = _find_occurrences(
        words, pa.array(list(model.weights), pa.large_string())
    )
    weights = np.fromiter(model.weights.values(), float)
    logits = model.sentence_bias + np.bincount(
        sentence_idx, weights[terms], len(sentences)
    )
    hazards = softplus(logits) * (words.sizes > 0)
    scores = -np.expm1(
        -softplus(model.leak) - arrays.segment_sums(hazards, text_offsets)
    )

    doc_idx = arrays.group_indices(np.diff(text_offsets))
    sentence_scores = -np.expm1(-hazards)
    doc_max = np.zeros(len(texts))
    np.maximum.at(doc_max, doc_idx, sentence_scores)
    cutoff = np.where(
        (scores >= threshold) & (doc_max > 0), np.minimum(doc_max, threshold), np.inf
    )
    flagged = np.flatnonzero(
        (sentence_scores >= cutoff[doc_idx]) & (logits > model.sentence_bias)
    )
    char_offsets = arrays.sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
    offending = arrays.struct(
        start=char_offsets[flagged] - char_offsets[text_offsets[doc_idx[flagged]]],
        sentence=pc.ascii_rtrim_whitespace(sentences.take(flagged)).cast(pa.string()),
        score=sentence_scores[flagged],
    )
    return arrays.struct(
        score=scores,
        predicted=(scores >= threshold).astype(np.int32),
        n_sentences=arrays.segment_sums(words.sizes > 0, text_offsets, np.int64),
        offending=arrays.lists(offending, np.searchsorted(flagged, text_offsets)),
    )
