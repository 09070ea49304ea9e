import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spokelake.llm.piece_lattice import build_suffix_array
from spokelake.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from spokelake.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, prose, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab \n▁=-"), min_size=1))
def test_encode_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_for_concatenated_and_tied_pieces(codec, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    concatenated = ("".join(rng.choices(pieces, k=5)) for _ in pieces)
    texts = [text.replace("▁", rng.choice(["", " "])) for text in concatenated]
    texts += pieces + [char * length for char in " =-a" for length in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library):
    rng = random.Random(1)
    id_lists = [rng.choices(range(3, 400), k=rng.randrange(8)) for _ in range(5_000)]
    id_lists += [[1, 272, 2], [0, 272], [272, 0], [1], [259, 272]]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


def test_suffix_array_is_sorted_up_to_max_depth():
    symbols = np.random.default_rng(1).choice([1, 2, 3_000], 2_000)
    prefixes = [
        symbols[start : start + 16].tolist()
        for start in build_suffix_array(symbols, 16)
    ]
    assert prefixes == sorted(
        symbols[start : start + 16].tolist() for start in range(2_000)
    )


def test_encode_decode_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " two  spaces ",
        "a" * 20_000,
        prose(random.Random(1), 100_000),
        "a▁b",
    ]
    encoded_df = encode_pieces(
        table(spark, enumerate(texts)), get_tokenizer_path(PIECE_MODEL)
    )
    decoded_df = decode_pieces(encoded_df.drop("text"), get_tokenizer_path(PIECE_MODEL))
    assert collect_by_id(decoded_df, "token_ids", "text", "round_trip") == {
        doc_id: (library.encode(text), text.replace("▁", " "), "▁" not in text)
        for doc_id, text in enumerate(text or "" for text in texts)
    }


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    rows = [(1, None), (2, [None, -1, 99_999])]
    df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    assert collect_by_id(
        decode_pieces(df, get_tokenizer_path(PIECE_MODEL)), "text"
    ) == {1: "", 2: " ⁇ " * 3}
