"""Segment a batch of words into pieces using a suffix array of their concatenated text."""

import itertools

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spokelake.llm import arrays
from spokelake.llm.piece_vocabulary import PieceVocabulary

_SEPARATOR, _FOREIGN = 0, 1
_BATCH_CHARS = 100_000


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of non-negative symbols, sorted to ``depth`` by prefix doubling."""
    keys, prefix_length = symbols.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        next_keys = np.zeros_like(keys)
        next_keys[:-prefix_length] = keys[prefix_length:]
        keys = keys * (keys.max() + 1) + next_keys
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


class PieceLattice:
    """Builds a lattice of all piece occurrences and selects the path that matches BPE's output."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        texts = sorted(vocabulary.reachable)
        self._ids = np.array([vocabulary.reachable[text] for text in texts])
        self._lengths = np.ones(vocabulary.size + 1, np.int64)
        self._lengths[self._ids] = [len(text) for text in texts]
        alphabet = sorted({ord(character) for text in texts for character in text})
        self._symbols = np.full(0x110000, _FOREIGN, np.uint32)
        self._symbols[alphabet] = _FOREIGN + 1 + np.arange(len(alphabet))
        # Suffixes starting with a piece sort in [piece, piece with its last symbol incremented).
        lengths = self._lengths[self._ids]
        piece_symbols = np.zeros((len(texts), vocabulary.longest), np.uint32)
        code_points, _ = arrays.to_code_points(pa.array(texts))
        piece_symbols[
            arrays.group_indices(lengths), arrays.concat_ranges(0, lengths)
        ] = self._symbols[code_points]
        self._lowest = self._comparable(piece_symbols.copy())
        piece_symbols[np.arange(len(texts)), lengths - 1] += 1
        self._beyond = self._comparable(piece_symbols)

    def _comparable(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"U{self._vocabulary.longest}").ravel()

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return each word's piece ids, using byte fallback for out-of-vocabulary characters."""
        sizes = np.diff(arrays.to_bytes(words)[1])
        batches = arrays.chunk_by_cost(sizes + 1, _BATCH_CHARS)
        return pa.concat_arrays([self._segment(words[batch]) for batch in batches])

    def _segment(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = arrays.to_code_points(words)
        symbols = np.insert(self._symbols[code_points], offsets[1:], _SEPARATOR)
        ends, pieces = self._edges(symbols)
        ends, pieces = self._relax(ends, pieces, len(symbols))
        word_offsets = np.searchsorted(ends, offsets + np.arange(len(offsets)), "right")
        oov_indices = np.flatnonzero(pieces == self._vocabulary.size)
        oov_code_points = np.insert(code_points, offsets[1:], 0)[ends[oov_indices] - 1]
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(pieces, token_counts).astype(np.int32)
        oov_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._vocabulary.size] = self._vocabulary.byte_ids[oov_bytes]
        return arrays.lists(ids, arrays.sizes_to_offsets(token_counts)[word_offsets])

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end and piece id of every occurrence, using two binary searches per piece."""
        depth = self._vocabulary.longest
        suffix_array = build_suffix_array(symbols, depth)
        padded = np.append(symbols, np.zeros(depth, np.uint32))
        suffixes = self._comparable(sliding_window_view(padded, depth)[suffix_array])
        range_starts = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._beyond) - range_starts
        starts = suffix_array[arrays.concat_ranges(range_starts, counts)]
        pieces = np.repeat(self._ids, counts)
        lengths = self._lengths[pieces]
        is_oov = symbols != _SEPARATOR
        is_oov[starts[lengths == 1]] = False
        oov_positions = np.flatnonzero(is_oov)
        sentinel_ids = np.full(len(oov_positions), self._vocabulary.size)
        return np.concatenate([starts + lengths, oov_positions + 1]), np.concatenate(
            [pieces, sentinel_ids]
        )

    def _relax(
        self, ends: np.ndarray, pieces: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        """Return the end positions and piece ids of the edges on the selected path, in order.

        The text splits into independent spans at positions that no edge crosses. Edges are sorted
        by end offset within their span, so each step relaxes one position in all spans at once.
        Exactly one edge into a position can follow the edge selected for its start position.
        """
        open_counts = np.bincount(ends - self._lengths[pieces] + 1, minlength=size + 1)
        is_boundary = (
            np.cumsum(open_counts - np.bincount(ends, minlength=size + 1)) == 0
        )
        positions = np.arange(size + 1)
        span_starts = np.maximum.accumulate(positions * is_boundary)
        steps = ends - span_starts[ends - 1]
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        ends, pieces = ends[order], pieces[order]
        starts = ends - self._lengths[pieces]
        # No edge ends at position 0, so point span-initial edges there to give them no predecessor.
        starts[is_boundary[starts]] = 0
        incoming_pieces = np.full(size + 1, self._vocabulary.size)
        for start, end in itertools.pairwise(
            arrays.sizes_to_offsets(np.bincount(steps)).tolist()
        ):
            is_valid = self._vocabulary.can_follow(
                incoming_pieces[starts[start:end]], pieces[start:end]
            )
            incoming_pieces[ends[start:end][is_valid]] = pieces[start:end][is_valid]

        is_reached, on_path = np.zeros((2, size + 1), bool)
        is_reached[ends] = True
        cursors = np.flatnonzero(is_boundary & is_reached)
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - self._lengths[incoming_pieces[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        return positions[on_path], incoming_pieces[on_path]
