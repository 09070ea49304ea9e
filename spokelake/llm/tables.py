"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, translate, xxhash64

from spokelake.sources.scratch import Scratch

# Tens of MB as a hash table, assuming each row holds a few numbers or one word.
BROADCAST_ROWS = 250_000

ROW_KEY = ["doc_id", "digest"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, _UPPER, _UPPER.lower())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "_result")
    with_struct = rows.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns({name: col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def with_join_hint(stored: DataFrame, row_count: int) -> DataFrame:
    """Add a join hint to a narrow, materialized table used as the right side of a join.

    Small tables are broadcast. Larger ones use a sort-merge join, where adaptive query execution
    splits the skewed partitions of the left side.
    """
    return broadcast(stored) if row_count <= BROADCAST_ROWS else stored.hint("merge")


def lookup(table: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize and count a narrow lookup table, then apply `with_join_hint`."""
    return with_join_hint(
        *(scratch or Scratch(table.sparkSession, "lookup")).save_counted(table)
    )


def row_key() -> list[Column]:
    """Return the `ROW_KEY` expressions. The text digest distinguishes rows that share an id."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("digest"),
    ]


def join_by_row_key(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join results to documents on `ROW_KEY` as a struct. Return the DataFrame and struct name."""
    struct_name = unique_column_name(docs, "_finding")
    result = col(struct_name)
    condition = col("doc_id").eqNullSafe(result["doc_id"]) & (
        xxhash64("text") == result["digest"]
    )
    return (
        docs.join(results.select(struct("*").alias(struct_name)), condition, how),
        struct_name,
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded`` on `ROW_KEY`."""
    return join_by_row_key(
        docs, lookup(excluded.select(ROW_KEY).distinct()), "left_anti"
    )[0]


def to_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Aggregate non-null values to one ``label`` per ``doc_id``, true if any value is nonzero."""
    non_null = labels.filter(col("doc_id").isNotNull() & col(column).isNotNull())
    return non_null.groupBy("doc_id").agg(
        F.max(col(column).cast("int") != 0).alias("label")
    )


def compute_partition_offsets(
    rows: DataFrame, partition_col: str, row_size: Column
) -> DataFrame:
    """Compute each partition's total size (``part_size``) and start offset (``part_start``).

    The partitions come from a sort, so the global window only sees one row per sort task.
    """
    totals = rows.groupBy(partition_col).agg(F.sum(row_size).alias("part_size"))
    running_total = F.sum("part_size").over(Window.orderBy(partition_col))
    return totals.withColumn("part_start", running_total - col("part_size"))
