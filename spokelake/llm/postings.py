"""Build the positional posting lists of an index segment and intersect them to match phrases.

Positions are word offsets within the whole segment. Each posting list is delta-encoded as
little-endian 32-bit integers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_schema

from spokelake.llm import arrays

# Sentinel term whose posting list holds each document's end position. It cannot equal a real word.
DOCUMENT_END_TERM = " "

_SPAN_COUNTS = ("first_word", "end_word", "n_matches", "n_exact")
_SPANS = pa.schema(
    {"segment": pa.int64(), "ordinal": pa.int32(), "item_id": pa.string()}
    | dict.fromkeys(_SPAN_COUNTS, pa.int64())
)
SPAN_SCHEMA = from_arrow_schema(_SPANS)

_CANDIDATE_BATCH_SIZE = 500_000


def build_posting_lists(
    words: arrays.WordBatch,
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Return a segment's terms (`DOCUMENT_END_TERM` first), frequencies and encoded postings."""
    codes, positions = arrays.distinct_pairs(words.codes, np.arange(len(words.codes)))
    is_start = arrays.mark_run_starts(codes)
    gaps = np.concatenate(
        [words.sizes, np.where(is_start, positions, np.diff(positions, prepend=0))]
    )
    offsets = np.concatenate(
        [[0], len(words.sizes) + np.flatnonzero(is_start), [len(gaps)]]
    )
    terms = [
        pa.array([DOCUMENT_END_TERM]),
        words.vocabulary.take(codes[is_start]).cast(pa.string()),
    ]
    encoded = arrays.from_bytes(gaps.astype("<u4").tobytes(), 4 * offsets).cast(
        pa.binary()
    )
    return pa.concat_arrays(terms), np.diff(offsets).astype(np.int32), encoded


class _PostingLists:
    """A subset of a segment's posting lists as one sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table) -> None:
        self.terms = rows["term"].combine_chunks()
        # Append an empty posting list to represent any term missing from the segment.
        self.frequencies = np.append(rows["frequency"].to_numpy(), 0)
        self._bounds = arrays.sizes_to_offsets(self.frequencies)
        prefix_sums = arrays.sizes_to_offsets(
            arrays.to_bytes(rows["gaps"].combine_chunks())[0].view("<u4")
        )
        self._positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self._bounds[:-1]], self.frequencies
        )
        keys = arrays.group_indices(self.frequencies) << 32 | self._positions
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def codes(self, terms: pa.Array) -> np.ndarray:
        """Return the index of each term's posting list."""
        indices = pc.index_in(terms, self.terms).fill_null(len(self.terms))
        return indices.to_numpy().astype(np.int64)

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[
            arrays.concat_ranges(self._bounds[codes], self.frequencies[codes])
        ]

    def distance(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term at or after its given position; over 2^31 if absent."""
        keys = codes << 32 | positions
        return self._keys[np.searchsorted(self._keys, keys)] - keys


class _Phrases:
    """The query phrases to match against one segment."""

    def __init__(self, terms: pa.ListArray, lists: _PostingLists, slop: int) -> None:
        self._lists, self._slop = lists, slop
        self.lengths = terms.value_lengths().to_numpy().astype(np.int64)
        self._starts = arrays.sizes_to_offsets(self.lengths)[:-1]
        self._codes = lists.codes(terms.flatten())
        phrase_indices = arrays.group_indices(self.lengths)
        rarest_first = np.lexsort((lists.frequencies[self._codes], phrase_indices))
        self._by_rarity = rarest_first - self._starts[phrase_indices]
        self._rarest = self._term(np.arange(len(terms)), 0)
        self.candidates = lists.frequencies[self._rarest[0]] * (slop + 1)

    def _term(
        self, phrases: np.ndarray, rarity_rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = self._by_rarity[self._starts[phrases] + rarity_rank]
        return self._codes[self._starts[phrases] + offsets], offsets

    def find(self, batch: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, start and end of each match, ignoring document boundaries."""
        codes, offsets = (column[batch] for column in self._rarest)
        batch_indices = arrays.group_indices(self._lists.frequencies[codes])
        max_starts = self._lists.positions(codes) - offsets[batch_indices]
        starts = (max_starts[:, None] - np.arange(self._slop + 1)).ravel()
        phrases = np.repeat(batch_indices + batch.start, self._slop + 1)
        phrases, starts = arrays.distinct_pairs(
            phrases[starts >= 0], starts[starts >= 0]
        )
        for rarity_rank in range(1, self.lengths[phrases].max(initial=0)):
            active = np.flatnonzero(self.lengths[phrases] > rarity_rank)
            codes, offsets = self._term(phrases[active], rarity_rank)
            failed = active[
                self._lists.distance(codes, starts[active] + offsets) > self._slop
            ]
            phrases = np.delete(phrases, failed)
            starts = np.delete(starts, failed)
        if not self._slop:
            return phrases, starts, starts + self.lengths[phrases]
        return self._follow(phrases, starts)

    def _follow(
        self, phrases: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep candidates whose terms match in order within the slop, each at its earliest hit."""
        skipped = np.zeros(len(phrases), np.int64)
        is_valid = self._lists.distance(self._codes[self._starts[phrases]], starts) == 0
        for offset in range(1, self.lengths[phrases].max(initial=0)):
            active = np.flatnonzero(is_valid & (self.lengths[phrases] > offset))
            codes = self._codes[self._starts[phrases[active]] + offset]
            skipped[active] += self._lists.distance(
                codes, starts[active] + offset + skipped[active]
            )
            is_valid &= skipped <= self._slop
        return (
            phrases[is_valid],
            starts[is_valid],
            (starts + self.lengths[phrases] + skipped)[is_valid],
        )


def match_phrases(probes: pa.Table, rows: pa.Table, slop: int) -> pa.Table:
    """Match ``probes`` against one segment's posting lists in ``rows`` and return the spans."""
    if not len(probes):
        return _SPANS.empty_table()
    lists = _PostingLists(rows)
    doc_offsets = np.append(
        0, lists.positions(lists.codes(pa.array([DOCUMENT_END_TERM])))
    )
    items = probes["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    phrases = _Phrases(probes["terms"].combine_chunks(), lists, slop)
    spans = np.zeros((6, 0), np.int64)
    for batch in arrays.chunk_by_cost(phrases.candidates, _CANDIDATE_BATCH_SIZE):
        phrase_indices, starts, ends = phrases.find(batch)
        ordinals = np.searchsorted(doc_offsets, starts, "right") - 1
        is_exact = ends - starts == phrases.lengths[phrase_indices]
        item_codes = items.indices.to_numpy()[phrase_indices]
        matches = np.array(
            [item_codes, ordinals, starts, ends, np.ones_like(ends), is_exact]
        )
        spans = _merge_spans(
            np.hstack([spans, matches[:, ends <= doc_offsets[ordinals + 1]]])
        )
    item_codes, ordinals, starts, ends, *counts = spans
    key_columns = [
        pa.repeat(probes["segment"][0], len(item_codes)),
        ordinals,
        items.dictionary.take(item_codes),
    ]
    position_columns = [starts - doc_offsets[ordinals], ends - doc_offsets[ordinals]]
    return pa.table([*key_columns, *position_columns, *counts], schema=_SPANS)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans (item, doc, start, end, two counts) per item and doc."""
    items, ordinals, starts, ends, *counts = spans[:, np.lexsort((spans[2], spans[0]))]
    max_ends = np.maximum.accumulate(items << 32 | ends) & 0xFFFFFFFF
    is_start = arrays.mark_run_starts(items, ordinals)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    offsets = np.append(np.flatnonzero(is_start), len(is_start))
    merged = [
        items[is_start],
        ordinals[is_start],
        starts[is_start],
        max_ends[offsets[1:] - 1],
    ]
    return np.array(
        [*merged, *(arrays.segment_sums(count, offsets) for count in counts)]
    )
