"""Tests for header mapping, the database reader, failover and row quarantine."""

import math

import pytest
from pyspark.sql import functions as F

from dialtally.functions.numbers import is_finite
from dialtally.plans import audit, extracts
from dialtally.sources.headers import resolve_column_mapping
from dialtally.sources.layouts import TABLE_SCHEMAS, SOURCE_TABLES
from dialtally.storage.folders import generate_unique_name
from tests import builders as build
from tests import odd_tables
from tests.comparison import assert_same_rows


def test_pattern_order_takes_precedence_over_column_order():
    assert resolve_column_mapping(["TOTAL_REGISTROS", "nREGISTROS"], "lead_loads") == {
        "records": "nREGISTROS"
    }


def test_tokens_match_substrings_and_measures_can_share_a_header():
    header = "PAGO FLEXIBLE Nro. Operaciones"
    mapping = resolve_column_mapping([header, "AVANCE EXTERNO Nro."], "client_log")
    assert mapping == dict.fromkeys(["advance_ops", "refi_ops", "per_ops"], header)


def test_exact_column_name_overrides_pattern_match():
    mapping = resolve_column_mapping(
        ["PAGO FLEXIBLE Nro.", "advance_ops"], "client_log"
    )
    assert mapping == {"advance_ops": "advance_ops", "refi_ops": "PAGO FLEXIBLE Nro."}


def test_header_binding_query_matches_column_mapping(spark, odd_dir):
    headers = {
        extract["extract_id"]: extract["headers"]
        for extract in odd_tables.draw()["source_extracts"]
    }
    for row in extracts.log_header_binding(spark, odd_dir).collect():
        column_names = [header or "" for header in headers[row.extract_id]]
        column = resolve_column_mapping(column_names, "client_log").get(row.measure)
        assert row.col_no == (column_names.index(column) + 1 if column else None)


def test_schema_check_reports_invalid_extracts_with_headers(spark, tmp_path, caplog):
    invalid_extract = {
        "extract_id": 1,
        "source": "leads",
        "headers": [" PERIODO", "N"],
        "cells": [],
    }
    data_dir = build.write_tables(
        tmp_path / "tables", source_extracts=[invalid_extract]
    )
    findings_dir = str(tmp_path / "findings")
    extracts.extract_schema_check(spark, data_dir, findings_dir=findings_dir)
    findings_df = spark.read.parquet(findings_dir).select(
        "verdict", "missing", "headers"
    )
    assert_same_rows(findings_df, [("fail", ["records"], ["PERIODO", "N"])])
    assert findings_dir in caplog.text


def test_quarantine_contains_exactly_the_rejected_rows_unmodified(
    spark, odd_dir, tmp_path
):
    counts = audit.rejected_rows(spark, odd_dir, quarantine_dir=str(tmp_path)).collect()
    for name in SOURCE_TABLES.values():
        quarantined_df = spark.read.parquet(str(tmp_path / name))
        raw_df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        rejected_counts = [
            row[1:]
            for row in counts
            if row.table_name == name and row.outcome != "kept"
        ]
        assert_same_rows(quarantined_df.groupBy("outcome").count(), rejected_counts)
        assert quarantined_df.drop("outcome").exceptAll(raw_df).isEmpty()


@pytest.fixture(scope="module")
def database_url(spark, odd_dir, tmp_path_factory):
    """Load the edge-case tables into an in-memory Derby database in this JVM and return its URL."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = f"jdbc:derby:memory:{generate_unique_name()};create=true"
    for name in (*SOURCE_TABLES.values(), "products", "work_orders"):
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        double_columns = [
            column
            for column, dtype in TABLE_SCHEMAS[name].types.items()
            if dtype == "double"
        ]
        finite_exprs = {
            column: F.when(is_finite(df[column]), df[column])
            for column in double_columns
        }
        df.withColumns(finite_exprs).write.jdbc(url, name)
    return url


def raise_connection_error(name):
    raise ConnectionError(f"no route to {name}")
