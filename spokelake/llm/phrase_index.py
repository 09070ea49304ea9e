"""A positional inverted index of a corpus, stored as Parquet, with phrase and proximity search.

The index is partitioned by document: each row is a ``segment`` that covers a few MB of text, with a
delta-encoded posting list per term. Building it needs no shuffle, and the segment size bounds even
the most frequent term's posting list. Phrases within a size limit are broadcast and matched
map-side, so posting lists are not shuffled either. Above that limit, posting lists and phrases are
shuffled and cogrouped, and each phrase is sent only to the segments that contain its rarest term.

Words are runs of digits, letters a-z after lower-casing A-Z, and non-ASCII characters.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from spokelake.llm import arrays, postings, runtime
from spokelake.llm.tables import ROW_KEY, ascii_lower, lookup, row_key, with_join_hint
from spokelake.sources import folders
from spokelake.sources.scratch import Scratch, materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTE_TABLE = arrays.build_translation_table(
    string.ascii_lowercase + string.digits
)

# Broadcast threshold for the phrases, measured by their size as an Arrow table.
BROADCAST_BYTES = 16 << 20
_OFFSET_BYTES = 4

_SCHEMA = (
    "segment long, lists array<struct<term: string, frequency: int, gaps: binary>>,"
    " documents array<struct<doc_id: long, digest: long, n_words: long>>"
)
# Readers load a whole row group into memory, so limit each row group to a few segments.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def tokenize_for_index(text: Column | str) -> Column:
    """Tokenize text the same way the index does. Null input returns null."""
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index at ``location``, reusable across searches and Spark sessions."""

    spark: SparkSession
    location: str

    @classmethod
    def build(cls, docs: DataFrame, location: str) -> "PhraseIndex":
        """Index every row's whole ``text`` at a location that does not exist yet."""
        segments = runtime.map_batches(
            docs.select(*row_key(), "text"), _index_segments, _SCHEMA
        )
        segments.write.options(**folders.WRITE_OPTIONS, **_PARQUET_OPTIONS).parquet(
            location
        )
        return cls(docs.sparkSession, location)

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``ordinal``, `ROW_KEY` and ``n_words`` of each indexed row."""
        exploded = self._rows().select(
            "segment", posexplode("documents").alias("ordinal", "row")
        )
        return exploded.select("segment", "ordinal", "row.*")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_size: int = 200_000
    ) -> DataFrame:
        """Find phrases, given as rows with a string ``item_id`` and a non-empty ``terms`` array.

        A match contains the terms in order within one document, with at most ``slop`` intervening
        words in total. An item's overlapping or adjacent matches are merged into one span. Each
        span has the document's ``segment`` and ``ordinal``, the ``item_id``, ``first_word``
        (zero-based), ``end_word`` (exclusive), ``n_matches``, and ``n_exact`` (matches with no
        intervening words).

        A task matches one segment at a time: against all phrases if they fit in `BROADCAST_BYTES`,
        otherwise against a block of about ``block_size`` phrases.
        """
        values = array_append("terms", coalesce("item_id", lit("")))
        row_bytes = octet_length(array_join(values, "")) + _OFFSET_BYTES * (
            size(values) + 1
        )
        with Scratch(self.spark, "phrase-search") as scratch:
            phrases, stats = scratch.save_measured(
                phrases.select("item_id", "terms").distinct(),
                rows=count("*"),
                size=F.sum(row_bytes),
            )
            if (stats["size"] or 0) <= BROADCAST_BYTES:
                return materialize(self._match_in_place(phrases, slop))
            num_blocks = stats["rows"] // block_size + 1
            return materialize(
                self._match_by_shuffle(phrases, slop, num_blocks, scratch)
            )

    def _match_in_place(self, phrases: DataFrame, slop: int) -> DataFrame:
        broadcast_phrases = self.spark.sparkContext.broadcast(
            phrases.toArrow().combine_chunks()
        )

        def match_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _match_segments(batches, broadcast_phrases.value, slop)

        segments = self._rows().select("segment", "lists")
        return runtime.map_batches(segments, match_segments, postings.SPAN_SCHEMA)

    def _match_by_shuffle(
        self, phrases: DataFrame, slop: int, num_blocks: int, scratch: Scratch
    ) -> DataFrame:
        runtime.prepare(self.spark)

        def match_segment(probes: pa.Table, lists: pa.Table) -> pa.Table:
            return postings.match_phrases(probes, lists, slop)

        block = pmod(xxhash64("terms"), lit(num_blocks))
        phrase_terms = phrases.select(
            "*", block.alias("block"), explode("terms").alias("term")
        )
        with_end_term = explode(array("term", lit(postings.DOCUMENT_END_TERM))).alias(
            "term"
        )
        required_terms = lookup(
            phrase_terms.select(with_end_term, "block").distinct(), scratch
        )
        lists = (
            self._rows().select("segment", inline("lists")).join(required_terms, "term")
        )
        probes = self._probes(phrase_terms, lists, scratch)
        cogrouped = probes.groupBy("segment", "block").cogroup(
            lists.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(match_segment, postings.SPAN_SCHEMA)

    def _probes(
        self, phrase_terms: DataFrame, lists: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Join each phrase to the segments that contain its rarest term."""
        totals = lists.groupBy("term", "block").agg(F.sum("frequency").alias("total"))
        with_totals = phrase_terms.join(
            lookup(totals, scratch), ["term", "block"], "left"
        ).fillna({"total": 0})
        rarest_term = F.min(struct("total", "term"))["term"].alias("term")
        keyed_phrases, stats = scratch.save_measured(
            with_totals.groupBy("item_id", "terms", "block").agg(rarest_term),
            words=F.sum(size("terms")),
        )
        segment_terms = self._rows().select(
            "segment", explode("lists.term").alias("term")
        )
        return segment_terms.join(
            with_join_hint(keyed_phrases, stats["words"] or 0), "term"
        ).drop("term")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.location)


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, (batch, texts) in enumerate(
        runtime.iter_text_batches(batches), first_segment
    ):
        words = arrays.split_words(texts, _WORD_BYTE_TABLE)
        terms, frequencies, gaps = postings.build_posting_lists(words)
        lists = arrays.struct(term=terms, frequency=frequencies, gaps=gaps)
        documents = arrays.struct(
            **{name: batch[name] for name in ROW_KEY}, n_words=words.sizes
        )
        yield pa.record_batch(
            {
                "segment": np.array([segment]),
                "lists": arrays.lists(lists, np.array([0, len(lists)])),
                "documents": arrays.lists(documents, np.array([0, len(documents)])),
            }
        )


def _match_segments(
    batches: Iterator[pa.RecordBatch], phrases: pa.Table, slop: int
) -> Iterator[pa.RecordBatch]:
    query_terms = pc.list_flatten(phrases["terms"]).unique().cast(pa.string())
    required_terms = pa.concat_arrays(
        [query_terms, pa.array([postings.DOCUMENT_END_TERM])]
    )
    for batch in batches:
        for segment, segment_lists in zip(batch["segment"], batch["lists"]):
            lists = pa.Table.from_struct_array(segment_lists.values)
            lists = lists.filter(pc.is_in(lists["term"], required_terms))
            probes = phrases.append_column("segment", pa.repeat(segment, len(phrases)))
            yield from postings.match_phrases(probes, lists, slop).to_batches()
