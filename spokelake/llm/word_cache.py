"""Word-level token id cache, so that each Python worker encodes a word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokelake.llm import arrays

_CACHE_BYTES = 16 << 20


class WordCache:
    """Caches token ids per word, for tokenizers that encode words independently of context.

    Once full, the cache accepts no new words. Frequent words are already cached by then.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: arrays.WordBatch) -> pa.ListArray:
        """Return each text's token ids by concatenating the ids of its words."""
        return words.gather(self._look_up(words.vocabulary))

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_idx >= 0)
        misses = np.delete(np.arange(len(vocabulary)), vocab_idx[hits])
        chunks = [self._ids.take(hits)]
        if len(misses):
            new_words = vocabulary.take(misses)
            chunks.append(self._encode_words(new_words))
            if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
                self._words = pa.concat_arrays([self._words, new_words])
                self._ids = pa.concat_arrays([self._ids, chunks[-1]])
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([vocab_idx[hits], misses]))
        )
