"""Batch text encoding with the ``tokenizers`` library."""

import functools
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokelake.llm import arrays
from spokelake.llm.word_cache import WordCache

_TRAILING_PUNCTUATION = ".,;:!?"
# First UTF-8 lead byte of scripts after Cyrillic, where Unicode versions can disagree on letters.
_UNFAMILIAR_BYTE = 0xD4
_PROBE_TEXT = (
    " It's one,  two\tTHREE!?\n\n4 5 . été\r\n\x0b\x0c- Four: fIve; unendingly... "
)


class BatchTokenizer:
    """Produces the same ids as ``tokenizers``, without special tokens, padding or truncation.

    Many tokenizers drop whitespace, lowercase, and split letters from punctuation. If a probe text
    confirms this, texts are encoded word by word through a cache, and ASCII alphabetic words go
    directly to the model, which is many times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache = WordCache(self._encode_parts)
        # Added tokens are matched first, so none may span words or occur inside an alphabetic word.
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        has_conflict = any(
            re.search(rf"\s|^[A-Za-z{_TRAILING_PUNCTUATION}]+$", token)
            for token in added_tokens
        )
        probe = pa.array([_PROBE_TEXT])
        self._by_word = not has_conflict and self._encode_by_word(
            probe
        ) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _to_list_array([encoding.ids for encoding in encodings])

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = arrays.split_words(texts)
        return words.gather(self._cache.encode(_pre_tokenize(words.vocabulary)))

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        is_alpha = pc.ascii_is_alpha(parts).to_numpy(zero_copy_only=False)
        tokenized = map(
            self._tokenizer.model.tokenize, parts.filter(is_alpha).to_pylist()
        )
        alpha_ids = _to_list_array(
            [[token.id for token in tokens] for tokens in tokenized]
        )
        all_ids = pa.concat_arrays(
            [alpha_ids, self._encode_whole(parts.filter(~is_alpha))]
        )
        return all_ids.take(np.argsort(np.argsort(~is_alpha, kind="stable")))


@functools.lru_cache(maxsize=1)
def batch_tokenizer(definition: str) -> BatchTokenizer:
    """Return the tokenizer for a JSON definition, cached per process for reuse across tasks."""
    return BatchTokenizer(definition)


def _pre_tokenize(words: pa.Array) -> arrays.WordBatch:
    """Split trailing punctuation from alphabetic words and lowercase A-Z; leave others as is."""
    data, offsets = arrays.to_bytes(words)
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_supported_script = (
        arrays.segment_sums(data >= _UNFAMILIAR_BYTE, offsets, np.int64) == 0
    )
    is_alpha = pc.and_(pc.utf8_is_alpha(stripped), is_supported_script)
    data, _ = arrays.to_bytes(pc.if_else(is_alpha, pc.ascii_lower(words), words))
    prefix_lengths = pc.if_else(
        is_alpha, pc.binary_length(stripped), pc.binary_length(words)
    )
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += prefix_lengths.to_numpy()
    parts = arrays.from_utf8_bytes(data, part_offsets).dictionary_encode()
    return arrays.WordBatch(
        parts.dictionary, parts.indices.to_numpy(), np.arange(0, len(part_offsets), 2)
    )


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    flat_ids = np.fromiter(itertools.chain.from_iterable(ids), np.int32)
    return arrays.lists(
        flat_ids, arrays.sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
    )
