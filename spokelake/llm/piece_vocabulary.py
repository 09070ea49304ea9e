"""The vocabulary of a SentencePiece BPE model, with a compatibility check for adjacent pieces.

BPE repeatedly merges the highest-scoring adjacent pair (leftmost on ties) until no merge applies.
The result is the unique segmentation in which every adjacent pair of pieces is the BPE encoding of
its own text. This local check lets a path through a piece lattice reproduce BPE's ids exactly.
"""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from spokelake.llm import arrays

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_CACHE_BITS = 20


class PieceVocabulary:
    """A model's pieces stored as arrays, with `SPACE_MARK` replaced by a plain space."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.size = model.get_piece_size()
        texts = [
            model.id_to_piece(piece).replace(SPACE_MARK, " ")
            for piece in range(self.size)
        ]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_special = [
            any(check(piece) for check in special_checks) for piece in range(self.size)
        ]
        self._ids = {
            text: piece for piece, text in enumerate(texts) if not is_special[piece]
        }
        self._scores = {
            text: model.get_score(piece) for text, piece in self._ids.items()
        }
        self.longest = max(map(len, self._ids))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(piece) for piece in self.byte_ids.tolist()):
            raise ValueError("the SentencePiece model must have byte fallback")

        surfaces = [
            (model.decode([piece]) if is_special[piece] else text).encode()
            for piece, text in enumerate(texts)
        ]
        for byte, piece in enumerate(self.byte_ids):
            surfaces[piece] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.is_spaced = np.array([text.startswith(" ") for text in texts])

        # Row ``size`` is the "no piece" sentinel: the start of a word or a byte-fallback character.
        shape = (self.size + 1, self.longest)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first, self._last = (
            np.full(shape, self.size, np.int32) for _ in range(2)
        )
        self.reachable = {
            text: piece for text, piece in self._ids.items() if self._trace(text)
        }
        self._pair_keys, self._pair_scores = self._mergeable_pairs()
        self._memo = np.full(1 << _CACHE_BITS, -1)

    def _trace(self, text: str) -> bool:
        """Run BPE on a piece's text, recording each step's outer symbols and next merge score."""
        piece, symbols = self._ids[text], list(text)
        for step in range(len(text)):
            self._first[piece, step] = self._ids.get(symbols[0], self.size)
            self._last[piece, step] = self._ids.get(symbols[-1], self.size)
            scores = [
                self._scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-np.inf)
            if best_score == -np.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._next_score[piece, step] = best_score
        return len(symbols) == 1

    def _mergeable_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids
        pairs = sorted(
            (self._key(ids[text[:split]], ids[text[split:]]), score)
            for text, score in self._scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        keys, scores = zip(*pairs, (self._key(self.size, self.size), -np.inf))
        return np.array(keys), np.array(scores, np.float32)

    def _key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        return left * np.int64(self.size + 1) + right

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces."""
        keys = self._key(left, right)
        slots = (arrays.mix64(keys) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            entries[misses] = keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by score and check that no cross-boundary merge applies."""
        is_compatible = np.zeros(len(left), bool)
        pair_indices = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pair_indices):
            keys = self._key(
                self._last[left, left_step], self._first[right, right_step]
            )
            indices = np.searchsorted(self._pair_keys, keys)
            cross_score = np.where(
                self._pair_keys[indices] == keys, self._pair_scores[indices], -np.inf
            )
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            finished = np.maximum(left_score, right_score) == -np.inf
            is_compatible[pair_indices[finished & ~merged]] = True
            active = ~(finished | merged)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
        return is_compatible
