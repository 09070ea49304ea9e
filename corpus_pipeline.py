"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

Every stage takes the session, the output of the previous stage, and the directory containing the
other tables. All stages except the last preserve their input columns, regardless of name, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spokelake.llm import stages
from spokelake.llm.pieces import encode_pieces
from spokelake.llm.queries import (
    BENCHMARK_WINDOW_WORDS,
    PIECE_MODEL,
    get_tokenizer_path,
)
from spokelake.session import build_session
from spokelake.sources.scratch import Scratch, working_scope
from spokelake.sources.tables import read_source_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null text) or a calibrated threshold."""
    return stages.drop_low_quality(docs, read_source_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop documents left blank."""
    return stages.drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return stages.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole benchmark item or ten consecutive words of one."""
    benchmark = read_source_table(spark, sf_dir, "benchmark")
    return stages.drop_contaminated(docs, benchmark, BENCHMARK_WINDOW_WORDS)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether the encoding round-trips."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_source_table(spark, sf_dir, "documents")
    output_scratch = Scratch(spark, "corpus")
    with Scratch(spark, "corpus-stages") as intermediate_scratch:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            target = (
                output_scratch if stage_number == len(STAGES) else intermediate_scratch
            )
            with working_scope():
                docs = target.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, write the output and clean up scratch tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded corpus"
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args()
    with working_scope():
        run(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
