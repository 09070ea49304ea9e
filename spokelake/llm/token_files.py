"""Store token ids in Parquet list columns, laid out for selective reads.

A token directory holds two tables. ``tokens`` has one row per document, sorted by ``doc_id`` within
and across files: ``shard``, ``doc_id``, ``offset`` in the shard, ``n_tokens`` and ``token_ids``.
``shards`` records each shard's start offset in the global token stream. It is written last, so a
directory without it is incomplete.

Row groups and pages are small and carry Parquet column and offset indexes. Readers can get token
counts without scanning the ids, and fetch a range of documents or tokens from a few pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from spokelake.llm import arrays, runtime
from spokelake.llm.tables import compute_partition_offsets, with_join_hint
from spokelake.llm.tokenizing import BatchTokenizer, batch_tokenizer
from spokelake.sources import folders

_TOKENS_SCHEMA = (
    "shard int, doc_id long, offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, part_size long, part_start long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, row group and page settings for token files.

    Dictionary encoding bit-packs ids based on the row group's cardinality. Delta encoding needs no
    dictionary page, which suits single-page reads. The other columns always use delta encoding.
    """

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 1024

    def writer_options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError("id_encoding must be 'dictionary' or 'delta'")
        use_dictionary = str(self.id_encoding == "dictionary").lower()
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": use_dictionary,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Document lengths vary widely, so the writer must check page sizes frequently.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a token directory."""

    spark: SparkSession
    location: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        tokenizer_path: str,
        eos_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> "TokenFiles":
        """Tokenize each row's full ``text``, append ``eos_id``, and write to a new location.

        ``tokenizer_path`` is a local ``tokenizers`` file, which is broadcast to the executors.
        No special tokens, padding or truncation are applied. Null text is treated as empty.
        Rows with a null id sort first, and ties on id are broken by the hash of the text.
        """
        spark = docs.sparkSession
        definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _encode_shard(batches, batch_tokenizer(definition.value), eos_id)

        texts = docs.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
        )
        sorted_texts = texts.orderBy("doc_id", "tie").drop("tie")
        writer = runtime.map_batches(sorted_texts, encode_shard, _TOKENS_SCHEMA).write
        writer.options(**folders.WRITE_OPTIONS, **layout.writer_options())
        writer.parquet(f"{location}/tokens")
        token_files = cls(spark, location)
        shards = compute_partition_offsets(
            token_files._tokens(), "shard", col("n_tokens")
        )
        shards.write.options(**folders.WRITE_OPTIONS).parquet(f"{location}/shards")
        return token_files

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` skip files and pages, and ``token_ids`` is pruned when unused.
        """
        return self._placed(self._tokens())

    def read_range(self, start: int, end: int) -> DataFrame:
        """Like `read`, but clipped to the global token range ``[start, end)``."""
        shard_start = col("part_start")
        shard = col("shard")
        offset = col("offset")
        overlaps = (shard_start < end) & (shard_start + col("part_size") > start)
        bounds = (
            self._shards()
            .filter(overlaps)
            .agg(F.min(shard), F.max(shard), F.max(shard_start))
        )
        min_shard, max_shard, max_shard_start = bounds.first()
        if min_shard is None or start >= end:
            return self.read().limit(0)
        before_end = (shard < max_shard) | (
            (shard == max_shard) & (offset < end - max_shard_start)
        )
        candidates = self._placed(
            self._tokens().filter((shard >= min_shard) & before_end)
        )
        clipped_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - clipped_start
        ids = F.slice(
            "token_ids",
            (clipped_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        clipped_cols = {"start": clipped_start, "n_tokens": length, "token_ids": ids}
        return candidates.filter(length > 0).withColumns(clipped_cols)

    def _placed(self, tokens: DataFrame) -> DataFrame:
        shards = self._shards()
        start = (col("part_start") + col("offset")).alias("start")
        joined = tokens.join(with_join_hint(shards, shards.count()), "shard")
        return joined.select("doc_id", start, "n_tokens", "token_ids")

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.location}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.location}/shards")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer, eos_id: int
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch, texts in runtime.iter_text_batches(batches):
        encoded = tokenizer.encode(texts)
        sizes = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), eos_id)
        offsets = arrays.sizes_to_offsets(sizes + 1)
        yield pa.record_batch(
            {
                "shard": np.full(len(batch), shard, np.int32),
                "doc_id": batch["doc_id"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": sizes + 1,
                "token_ids": arrays.lists(ids, offsets),
            }
        )
        tokens_written += len(ids)
