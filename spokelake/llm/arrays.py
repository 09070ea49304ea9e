"""NumPy and Arrow helpers for processing a batch of texts within a Spark task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20

# Fixed per-row overhead, so that batches of very short texts are also bounded.
_ROW_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum along the last axis between consecutive offsets; empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype or values.dtype)
    if len(non_empty):
        totals[..., non_empty] = np.add.reduceat(
            values, offsets[non_empty], axis=-1, dtype=totals.dtype
        )
    return totals


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two integer columns with values in [0, 2^31)."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    keys = keys[mark_run_starts(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that fit the budget; an item over budget gets its own slice."""
    cumulative_costs = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Slice texts into batches of about `BATCH_BYTES`, without splitting any text."""
    return chunk_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, BATCH_BYTES
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets, without copying the buffer."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_utf8_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Like `from_bytes`, but for UTF-8 strings. Offsets must fall on character boundaries."""
    return from_bytes(data, offsets).view(pa.large_string())


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    utf32_bytes = to_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def well_formed(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8, which Spark allows, with U+FFFD."""
    raw = from_bytes(*to_bytes(texts))
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        decoded = [text.decode(errors="replace") for text in raw.to_pylist()]
        return pa.array(decoded, pa.large_string())


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from named columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WordBatch(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``vocabulary`` ids ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def gather(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Look up each word's list by vocabulary id and concatenate the lists per text."""
        word_lists = vocab_lists.take(self.codes)
        return lists(word_lists.flatten(), word_lists.offsets.to_numpy()[self.bounds])


def build_translation_table(allowed_ascii: str | None = None) -> bytes:
    """Build a byte table that lowercases A-Z, then maps ASCII not in ``allowed_ascii`` to spaces.

    If ``allowed_ascii`` is None, the table only lowercases.
    """
    lowercase_table = bytes(range(256)).lower()
    if allowed_ascii is None:
        return lowercase_table
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_ascii else ord(" ")
        for byte in lowercase_table
    )


def split_words(texts: pa.Array, table: bytes | None = None) -> WordBatch:
    """Split texts on ASCII whitespace after applying an optional `build_translation_table` table."""
    data, offsets = to_bytes(texts)
    translated = data if table is None else data.tobytes().translate(table)
    words = pc.ascii_split_whitespace(from_utf8_bytes(translated, offsets))
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return WordBatch(
        encoded.dictionary,
        codes[is_word],
        sizes_to_offsets(is_word)[words.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = to_bytes(strings)
    return mix64(
        segment_sums(mix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets)
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` hashes, zero-padded at the end."""
    padded = np.concatenate([values, np.zeros(width, np.uint64)])
    hashes = mix64(values)
    for offset in range(1, width):
        hashes = mix64(hashes + padded[offset : offset + len(values)])
    return hashes
