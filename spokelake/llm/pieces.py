"""SentencePiece encoding and decoding of whole corpora.

Each task splits its texts at boundaries that no piece can span, concatenates the uncached
fragments, and segments them with a `PieceLattice`. The ids match those of the ``sentencepiece``
library, which is used only to read the model file. Models must be BPE with byte fallback, prepend
a space to the text, and apply no other normalisation.
"""

import codecs
import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from spokelake.llm import arrays, runtime
from spokelake.llm.piece_lattice import PieceLattice
from spokelake.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary
from spokelake.llm.tables import with_struct_fields
from spokelake.llm.word_cache import WordCache

# Detects unsupported models: other model types and normalisations encode this text differently.
_MODEL_PROBE = "  Unbelievably, thestringent ﬁ Ａ e\u0301 ½   1234\ttokenizations\n"

_DECODE_ERROR_HANDLER = "spokelake.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("\ufffd", error.start + 1))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each row's full ``text`` as ``token_ids``, overwriting any existing output columns.

    ``model_file`` is a local file that is broadcast to the executors; an unsupported model raises
    ``ValueError``. ``n_tokens`` is the number of ids, and ``round_trip`` is true if decoding them
    reproduces the text. That holds unless the text contains U+2581, which SentencePiece treats as
    a space. Null text is treated as empty and produces no ids.
    """
    model = _broadcast_model(docs.sparkSession, model_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(model.value)
        ids = codec.encode(texts)
        return arrays.struct(
            token_ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            round_trip=pc.equal(codec.decode(ids), texts),
        )

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(
        docs,
        runtime.make_text_udf(docs.sparkSession, encode_and_decode, schema)("text"),
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column, overwriting it if it exists.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. Null or out-of-range
    ids are treated as the unknown piece. A null list decodes to an empty string.
    """
    model = _broadcast_model(df.sparkSession, model_file)
    runtime.prepare(df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(model.value).decode(ids).cast(pa.string())

    return df.withColumn("text", decode("token_ids"))


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    content = Path(model_file).read_bytes()
    # Validate on the driver so that an unsupported model fails before any job starts.
    _get_codec(content)
    return spark.sparkContext.broadcast(content)


class PieceCodec:
    """Encodes and decodes batches with one model."""

    def __init__(self, content: bytes) -> None:
        model = SentencePieceProcessor(model_proto=content)
        self._unknown_id = model.unk_id()
        self._vocabulary = PieceVocabulary(model)
        self._cache = WordCache(PieceLattice(self._vocabulary).segment)
        self._can_cut = self._cuttable_byte_pairs()
        if self.encode(pa.array([_MODEL_PROBE])).to_pylist() != model.encode(
            [_MODEL_PROBE]
        ):
            raise ValueError(
                "the SentencePiece model must be BPE and must not normalise its text"
            )

    def _cuttable_byte_pairs(self) -> np.ndarray:
        """Return a mask of the byte pairs that never occur inside a piece or a UTF-8 character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        data, offsets = arrays.to_bytes(pa.array(list(self._vocabulary.reachable)))
        inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
        can_split[data[inner_positions - 1], data[inner_positions]] = False
        return can_split.ravel()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = arrays.to_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + arrays.sizes_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = arrays.from_utf8_bytes(data, fragment_offsets).dictionary_encode()
        codes = fragments.indices.to_numpy()
        text_offsets = np.searchsorted(fragment_offsets, offsets)
        return self._cache.encode(
            arrays.WordBatch(fragments.dictionary, codes, text_offsets)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        vocabulary = self._vocabulary
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocabulary.size), ids, self._unknown_id)
        data, piece_offsets = arrays.to_bytes(vocabulary.surfaces.take(ids))
        offsets = piece_offsets[
            arrays.sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        # Strip the space prepended during encoding, which is part of the first non-empty piece.
        has_prefix_space = np.diff(offsets) > 0
        first_pieces = (
            np.searchsorted(piece_offsets, offsets[:-1][has_prefix_space], "right") - 1
        )
        has_prefix_space[has_prefix_space] = vocabulary.is_spaced[ids[first_pieces]]
        data = np.delete(data, offsets[:-1][has_prefix_space])
        raw = arrays.from_bytes(
            data, offsets - arrays.sizes_to_offsets(has_prefix_space)
        )
        try:
            return raw.cast(pa.large_string())
        except pa.ArrowInvalid:
            decoded = [
                text.decode(errors=_DECODE_ERROR_HANDLER) for text in raw.to_pylist()
            ]
            return pa.array(decoded, pa.large_string())


@functools.lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)
