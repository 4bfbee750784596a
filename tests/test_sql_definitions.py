"""Tests that each query with a reference SQL definition returns the same rows as that SQL."""

import re
from importlib import import_module
from pathlib import Path

import pytest

from dialtally.plans.catalog import discover_queries
from tests import builders
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
DEFINITIONS = {
    name: definition
    for name, query in QUERIES.items()
    if (
        definition := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
DOCUMENTATION = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
DOCUMENTED_COLUMNS = dict(re.findall(r"- \*\*(\w+)\*\*.*\n\n  `(.*)`", DOCUMENTATION))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    empty_lookups = dict.fromkeys(builders.LOOKUPS, ())
    return builders.write_tables(tmp_path_factory.mktemp("empty"), **empty_lookups)


def make_query_runner(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir).collect()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, sample_dir, side_by_side, name):
    rows = side_by_side(make_query_runner(spark, sample_dir))
    assert rows
    assert_matches_sql(rows, DEFINITIONS[name], sample_dir)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_edge_case_data(cluster_like, odd_dir, side_by_side, name):
    rows = side_by_side(make_query_runner(cluster_like, odd_dir))
    assert rows
    assert_matches_sql(rows, DEFINITIONS[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_documented_schema_and_no_data(
    spark, empty_dir, side_by_side, name
):
    def run_query(query_name):
        result_df = QUERIES[query_name](spark, empty_dir)
        return ", ".join(map(" ".join, result_df.dtypes)), result_df.collect()

    schema, rows = side_by_side(run_query)
    assert schema == DOCUMENTED_COLUMNS[name]
    if name == "publish_report":
        assert [row.row_count for row in rows] == [0] * 7
    else:
        assert rows == []
