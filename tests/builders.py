"""Builders for small source tables used in tests. All names and figures are synthetic.

Row builders default to a typical, in-scope row, so tests only override the relevant fields.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.sources.layouts import TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}

ADVANCE = 325
REFI = 569
MAIN_CARD = 499
EXTRA_CARD = 444
PRODUCT_ORDERS = {MAIN_CARD: 101, EXTRA_CARD: 102, REFI: 103, ADVANCE: 104}


def activity(**overrides) -> dict:
    return {
        "agent_code": "ANA",
        "period": 202601,
        "work_date": "2026-01-05",
        "product_id": ADVANCE,
        "attempts": 10,
        "contacts": 4,
        "commitments": 1,
        "committed_amount": "100",
        "shift": 8.0,
        "loaded_at": datetime(2026, 1, 6, 2),
    } | overrides


def make_sale(**overrides) -> dict:
    row = {
        "agent_code": "ANA",
        "period": 202601,
        "campaign": "AVANCE",
        "units": 1,
        "amount": "100",
    }
    return row | overrides


def make_review(**overrides) -> dict:
    return {
        "call_id": 1,
        "agent_code": "ANA",
        "called_at": "2026-01-05 10:00:00",
        "period": 202601,
        "cycle": 1,
        "score": "80",
        "product_id": ADVANCE,
    } | overrides


def make_lead(**overrides) -> dict:
    return {
        "period": 202601,
        "product_id": ADVANCE,
        "load_kind": 1,
        "records": "50",
    } | overrides


def make_log_row(log_date: str | None = "2026-01-05", **overrides) -> dict:
    return {
        "branch_id": 1,
        "log_date": log_date,
        "loaded_at": datetime(2026, 1, 6, 7),
    } | overrides


def make_ledger_entry(**overrides) -> dict:
    return {
        "ot": 104,
        "client": "Banco Acme",
        "service_year": 2026,
        "service_month": "1. Enero",
        "portfolio": "North",
        "provision": 100.0,
        "invoiced": 90.0,
    } | overrides


def make_primary_response(value: str = "40000", **overrides) -> dict:
    return {
        "response_id": 1,
        "provider": "primary",
        "requested_day": date(2026, 3, 10),
        "http_status": 200,
        "payload": json.dumps({"Series": {"Obs": [{"value": value}]}}),
    } | overrides


def make_secondary_response(value: float | str, **overrides) -> dict:
    payload = json.dumps(
        {"serie": [{"fecha": "2026-03-09T03:00:00.000Z", "valor": value}]}
    )
    return make_primary_response(provider="secondary", payload=payload) | overrides


LOOKUPS = {
    "products": [
        {"product_id": key, "product_name": f"ACME {key}"} for key in PRODUCT_ORDERS
    ],
    "work_orders": [
        {"product_id": key, "ot": ot} for key, ot in PRODUCT_ORDERS.items()
    ],
    "order_map": [
        {"ot": 103, "product": "Pago Flexible"},
        {"ot": 104, "product": "avance"},
    ],
    "rate_responses": [make_primary_response()],
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    fields = [
        (column, ARROW_TYPES[dtype])
        for column, dtype in TABLE_SCHEMAS[name].types.items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), TABLE_SCHEMAS[name].schema
    )


def account(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS, **tables
) -> AccountSources:
    """Build sources from rows, DataFrames or exceptions to raise. Omitted fact tables are empty."""

    def load(name: str) -> DataFrame:
        source = (LOOKUPS | tables).get(name, [])
        if isinstance(source, Exception):
            raise source
        return source if isinstance(source, DataFrame) else table(spark, name, source)

    return AccountSources(spark, load, settings)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted fact tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        arrow_table = make_arrow_table(name, (LOOKUPS | tables).get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def deliver(inbox: Path, name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to ``<inbox>/<name>``, so readers never see a partial write."""
    folder = inbox / name
    folder.mkdir(parents=True, exist_ok=True)
    target = folder / f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(name, rows), folder / "_draft")
    (folder / "_draft").rename(target)
