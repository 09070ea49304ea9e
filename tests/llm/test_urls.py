import random

import pytest
from pyspark.sql.functions import lit

from spokelake.llm import urls
from spokelake.llm.queries import URL_RULES
from tests.llm.corpus import PAGES_SCHEMA, collect_by_id, table, words

PARSE_CASES = {
    "HTTP://W.Example.NET/en/A?x=/de/#y": (
        "w.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://É.example.com?u=http://example.com/de/": (
        "É.example.com",
        "",
        None,
        "allow",
    ),
    "example.com/de/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def generate_labelled_urls(spark, seed, count):
    """Generate clean and spam URLs; spam has a hex host, many parameters or a spam-only suffix."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, page = words(rng, 2)
        spam_urls = [
            f"http://{rng.getrandbits(64):x}.fair.example/{page}",
            f"http://{site}.fair.example/{page}?a=1&b=2&c=3&d={rng.randrange(99)}",
            f"http://{site}.foul.example/{page}",
        ]
        rows += [
            (f"http://{site}.fair.example/{page}", False),
            (rng.choice(spam_urls), True),
        ]
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    return urls.train_url_model(generate_labelled_urls(spark, 1, 400), max_examples=500)


def test_longest_matching_rule_takes_precedence(spark):
    pages = table(spark, enumerate(PARSE_CASES), PAGES_SCHEMA)
    verdicts = urls.filter_urls(
        pages, urls.train_url_model(urls.label_by_terms(pages)), URL_RULES
    )
    assert (
        collect_by_id(verdicts, "host", "path", "rule", "verdict", key="url")
        == PARSE_CASES
    )


def test_model_classifies_unseen_urls(spark, model):
    verdicts = urls.filter_urls(generate_labelled_urls(spark, 2, 200), model).collect()
    assert sum(
        row.blocked == (row.verdict == "block") for row in verdicts
    ) >= 0.98 * len(verdicts)


def test_scores_edge_case_urls_and_preserves_other_columns(spark, model):
    edge_cases = [
        *PARSE_CASES,
        "",
        "http://a.example/" + "a" * 300_000,
        "http://\U0001f6b2.example/\n",
    ]
    conflicting_cols = dict.fromkeys(
        ["features", "probability", "suffix", "page", "query"], lit("mine")
    )
    verdicts = urls.filter_urls(
        table(spark, enumerate(edge_cases), PAGES_SCHEMA).withColumns(conflicting_cols),
        model,
    )
    rows = verdicts.collect()
    assert len(rows) == len(edge_cases)
    assert all(0 <= row.block_score <= 1 for row in rows)
    assert {row[name] for row in rows for name in conflicting_cols} == {"mine"}


def test_terms_match_only_whole_words_in_host(spark):
    hosts = {
        "Casino-win.example": True,
        "roads.example": False,
        "a.example/casino": False,
    }
    pages = table(spark, [(0, f"http://{host}") for host in hosts], PAGES_SCHEMA)
    assert [row.blocked for row in urls.label_by_terms(pages).collect()] == list(
        hosts.values()
    )


def test_entropy_is_in_bits_per_character(spark):
    bits = spark.range(1).select(
        *(urls.entropy(lit(t)) for t in ("", "aaa", "abab", "a\nbc"))
    )
    assert list(bits.first()) == pytest.approx([0, 0, 1, 2])
