import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spokelake.llm import arrays, word_cache
from spokelake.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from spokelake.llm.token_files import TokenFileLayout, TokenFiles
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose, table

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    typical_texts = [
        prose(rng, rng.randint(1, 400), rng.choice(list(SYLLABLES))) for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>ΟΔΟΣ 's  x",
        *typical_texts,
        prose(rng, 30_000),
    ]


def written(spark, texts, output_dir, name=WORD_TOKENIZER, layout=TokenFileLayout()):
    rows = random.Random(2).sample(list(enumerate(texts)), len(texts))
    return TokenFiles.write(
        table(spark, rows),
        str(output_dir),
        get_tokenizer_path(name),
        EOS_TOKEN_ID,
        layout,
    )


def reference_token_ids(texts, name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [EOS_TOKEN_ID]
        for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_files_contain_reference_token_ids_in_order(
    spark, configure, texts, tmp_path, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = written(spark, texts, tmp_path, name)
    ids = reference_token_ids(texts, name)
    offsets = itertools.accumulate(map(len, ids), initial=0)
    assert collect_rows(files.read()) == list(
        zip(itertools.count(), offsets, map(len, ids), ids)
    )

    parts = [
        pq.read_table(file) for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert len(parts) > 1
    assert pa.concat_tables(parts)["token_ids"].to_pylist() == ids

    stream = list(itertools.chain(*ids))
    for start, end in [
        (0, 3),
        (5_000, 60_000),
        (70, 70),
        (len(stream) - 2, len(stream) + 9),
    ]:
        slices = collect_rows(files.read_range(start, end).select("start", "token_ids"))
        assert [token for _, token_ids in slices for token in token_ids] == stream[
            start:end
        ]


@pytest.mark.parametrize(
    ("choice", "encoding"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_options_apply_to_parquet_files(
    spark, texts, tmp_path, choice, encoding
):
    files = written(
        spark,
        texts,
        tmp_path,
        layout=TokenFileLayout(choice, 32 << 10, page_bytes=4 << 10),
    )
    metadata = [
        pq.read_metadata(file) for file in (tmp_path / "tokens").glob("*.parquet")
    ]
    assert sum(file_metadata.num_row_groups for file_metadata in metadata) > len(
        metadata
    )
    doc_id_chunk, token_ids_chunk = (metadata[0].row_group(0).column(i) for i in (1, 4))
    assert encoding in token_ids_chunk.encodings and token_ids_chunk.has_offset_index
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and doc_id_chunk.has_column_index
    )

    filtered_df = files.read().filter("doc_id = 200")
    assert filtered_df.first().token_ids == reference_token_ids([texts[200]])[0]
    plan = (
        filtered_df.select("n_tokens")._jdf.queryExecution().executedPlan().toString()
    )
    assert "EqualTo(doc_id,200)" in plan and "token_ids" not in plan


def test_duplicate_and_null_ids_get_distinct_offsets(spark, tmp_path):
    docs = table(spark, [(4, "a"), (None, "a a"), (4, "a")])
    files = TokenFiles.write(
        docs, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    assert collect_rows(files.read().select("doc_id", "start")) == [
        (None, 0),
        (4, 3),
        (4, 5),
    ]


def test_full_cache_reencodes_uncached_words_with_same_result(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 20)
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = word_cache.WordCache(encode_as_lengths)
    batches = (
        arrays.split_words(pa.array([text])) for text in ("a bb a", "ccc bb", "a ccc")
    )
    assert [cache.encode(batch)[0].as_py() for batch in batches] == [
        [1, 2, 1],
        [3, 2],
        [1, 3],
    ]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]
