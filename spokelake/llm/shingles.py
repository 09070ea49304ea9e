"""Word shingle sets, with MinHash sketches and support for exact overlap."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spokelake.llm import arrays

NUM_MINHASHES = 128
SKETCH_SCHEMA = "n_shingles long, fingerprint binary, tokens binary, parities binary"

_PARITY_BITS = 2048
_LOWERCASE_TABLE = arrays.build_translation_table()
_PERMUTATIONS = arrays.mix64(np.arange(NUM_MINHASHES)).astype(np.uint32) | np.uint32(1)


class Sketches(NamedTuple):
    """A batch of sketches, with one row per shingle set."""

    sizes: np.ndarray
    tokens: np.ndarray
    parities: np.ndarray

    def agreements(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count matching MinHash values per pair. The match rate estimates Jaccard similarity."""
        return (self.tokens[left] == self.tokens[right]).sum(axis=1, dtype=np.int16)

    def similarity_bound(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's Jaccard similarity.

        Each differing parity bit implies at least one shingle in the symmetric difference.
        """
        hamming = np.bitwise_count(self.parities[left] ^ self.parities[right]).sum(
            1, dtype=np.int64
        )
        min_difference = np.maximum(
            hamming, np.abs(self.sizes[left] - self.sizes[right])
        )
        total_size = self.sizes[left] + self.sizes[right]
        return (total_size - min_difference) / (total_size + min_difference)


def to_minhash_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert a ``tokens`` column to a matrix with one MinHash signature per row."""
    return arrays.to_bytes(signatures)[0].view("<u2").reshape(-1, NUM_MINHASHES)


def read_sketches(structs: pa.StructArray) -> Sketches:
    """Unpack structs that have the fields of `SKETCH_SCHEMA`."""
    parities = arrays.to_bytes(structs.field("parities"))[0].view("<u8")
    sizes = structs.field("n_shingles").to_numpy()
    signatures = to_minhash_matrix(structs.field("tokens"))
    return Sketches(sizes, signatures, parities.reshape(-1, _PARITY_BITS // 64))


def compute_sketches(texts: pa.Array, width: int) -> pa.Array:
    """Compute each text's shingle count, 128-bit fingerprint, MinHash signature and parity bits."""
    shingles, offsets = _distinct_shingles(texts, width)
    sizes = np.diff(offsets)
    non_empty_rows = np.flatnonzero(sizes)
    signatures = np.zeros((len(texts), NUM_MINHASHES), "<u2")
    if len(non_empty_rows):
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = offsets[non_empty_rows]
        permuted = np.empty_like(hashes32)
        for index, multiplier in enumerate(_PERMUTATIONS):
            np.multiply(hashes32, multiplier, out=permuted)
            signatures[non_empty_rows, index] = (
                np.minimum.reduceat(permuted, starts) & 0xFFFF
            )
    counts = np.zeros(len(texts) * _PARITY_BITS, np.uint8)
    bit_indices = (shingles & np.uint64(_PARITY_BITS - 1)).astype(np.int64)
    np.add.at(
        counts, arrays.group_indices(sizes) * _PARITY_BITS + bit_indices, np.uint8(1)
    )
    hash_sums = [
        arrays.segment_sums(hashes, offsets)
        for hashes in (shingles, arrays.mix64(shingles))
    ]
    return arrays.struct(
        n_shingles=sizes,
        fingerprint=_rows_as_bytes(np.column_stack(hash_sums)),
        tokens=_rows_as_bytes(signatures),
        parities=_rows_as_bytes(np.packbits(counts & 1).reshape(len(texts), -1)),
    )


def build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles. A shorter text has one, or none if blank."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts, _LOWERCASE_TABLE)
    # Zero-pad between texts so that a text shorter than the width still forms one shingle.
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[arrays.concat_ranges(starts, words.sizes)] = arrays.hash_strings(
        words.vocabulary
    )[words.codes]
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    shingles = arrays.hash_windows(padded, width)[arrays.concat_ranges(starts, counts)]
    offsets = arrays.sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = arrays.mark_run_starts(arrays.group_indices(counts), shingles)
    return shingles[is_first], arrays.sizes_to_offsets(is_first)[offsets]


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix[0].nbytes
    return arrays.from_bytes(matrix.tobytes(), offsets).cast(pa.binary())
