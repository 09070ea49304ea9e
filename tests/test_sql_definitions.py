"""Tests that each query with a SQL definition matches DuckDB's result for that SQL."""

from importlib import resources

import pytest

from spokelake.definitions import get_query_sql
from spokelake.ready_made import PACKAGES, get_package_queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    (package, name)
    for package in PACKAGES
    for name in get_package_queries(package)
    if (resources.files(f"spokelake.{package}") / "sql" / f"{name}.sql").is_file()
]


@pytest.mark.parametrize(("package", "name"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, awkward, package, name):
    result_df = get_package_queries(package)[name](spark, awkward)
    assert_matches_sql(result_df, awkward, get_query_sql(package, name))


@pytest.mark.parametrize(("package", "name"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_with_ansi_mode_disabled(
    spark, configure, small_sample, package, name
):
    configure({"spark.sql.ansi.enabled": "false"})
    result_df = get_package_queries(package)[name](spark, small_sample)
    assert_matches_sql(result_df, small_sample, get_query_sql(package, name))


def test_every_sql_definition_has_a_query():
    package_dirs = [resources.files(f"spokelake.{package}") for package in PACKAGES]
    sql_names = [
        file.stem for package_dir in package_dirs for file in package_dir.rglob("*.sql")
    ]
    query_names = [name for name in sql_names if not name.startswith("exact_")]
    assert sorted(query_names) == sorted(name for _, name in QUERIES_WITH_SQL)
