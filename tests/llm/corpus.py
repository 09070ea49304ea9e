"""Helpers for generating synthetic text and building small test tables."""

import random

import pyarrow as pa

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu".split(),
    "bb": "str sch ost erz ung ach öt".split(),
    "cc": "да но ли ве ру ст".split(),
}

# Null, empty, blank, no letters, control characters, unusual whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\x0b\x0c\r",
        "12 + 34 !",
        "\x00",
        "x",
        "a\x1cb\u00a0c\u2028d\x85e",
    ),
    *("\U0001f6b2\U0001f6b2 İ ẞ e\u0301 \u0301", "\n\nA\n\n"),
]

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate n_words random words, with ten words per sentence and two sentences per line."""
    separators = {9: ". ", 19: ".\n"}
    tokens = words(rng, n_words, language)
    return "".join(
        word + separators.get(i % 20, " ") for i, word in enumerate(tokens)
    ).rstrip()


def arrow_table(rows, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows, schema: pa.Schema = DOCUMENTS_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_by_id(df, *columns: str, key: str = "doc_id") -> dict:
    """Map each id to its column value, or to a tuple for multiple columns. Ids must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
