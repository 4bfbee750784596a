"""Raw schema definitions and schema validation for source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.numbers import parse_number

LOG_MEASURES = (
    "advance_ops",
    "advance_amount",
    "insurance_ops",
    "refi_ops",
    "refi_amount",
    "plan_zero_ops",
    "per_ops",
    "card_main",
    "card_extra",
    "card_digital",
    "card_other",
)

# Required for ledger reconciliation; the rest of the report is unaffected if they are missing.
LEDGER_VALUE_COLUMNS = ("provision", "invoiced", "service_month", "service_year")

# When file schemas differ, this column lists the raw columns missing from each row's source file.
UNBOUND = "unbound"


class SourceError(Exception):
    """Raised when a source is unreadable or invalid."""


class MissingColumnsError(SourceError):
    """Raised when a source is missing required columns."""

    def __init__(self, table_name: str, missing: Sequence[str], found: Sequence[str]):
        super().__init__(
            f"{table_name} lacks {', '.join(missing)}; found: {', '.join(found)}"
        )


def summarize_error(error: Exception) -> str:
    """Return a one-line error message without the JVM stack trace."""
    message = str(getattr(error, "java_exception", error)).strip()
    return message.partition("\n")[0] or type(error).__name__


@dataclass(frozen=True)
class TableSchema:
    """Column types of a raw table.

    ``optional`` columns may be missing. ``classified`` columns replace ``product_id`` in copies
    of the table that were exported after classification.
    """

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    classified: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def required(self, columns: Iterable[str]) -> list[str]:
        """Return the required columns, given the columns present in the source."""
        optional_columns = set(self.optional)
        if self.classified and set(self.classified) <= set(columns):
            optional_columns.add("product_id")
        return [name for name in self.types if name not in optional_columns]


TABLE_SCHEMAS = {
    "agent_activity": TableSchema(
        {
            "agent_code": "string",
            "period": "int",
            "work_date": "string",
            "person_id": "bigint",
            "agent_name": "string",
            "product_id": "bigint",
            "product_name": "string",
            "attempts": "bigint",
            "contacts": "bigint",
            "commitments": "bigint",
            "committed_amount": "string",
            "shift": "double",
            "talk": "double",
            "available": "double",
            "aht": "double",
            "loaded_at": "timestamp_ntz",
        },
        optional=("person_id", "agent_name", "product_name", "loaded_at"),
        classified={"ot": "bigint", "campaign": "string"},
    ),
    "agent_sales": TableSchema(
        {
            "agent_code": "string",
            "period": "int",
            "campaign": "string",
            "units": "bigint",
            "amount": "string",
        }
    ),
    "call_reviews": TableSchema(
        {
            "call_id": "bigint",
            "person_id": "bigint",
            "agent_code": "string",
            "called_at": "string",
            "period": "int",
            "cycle": "int",
            "score": "string",
            "product_id": "bigint",
            "product_name": "string",
            "customer_id": "bigint",
        },
        optional=("call_id", "person_id", "period", "product_name", "customer_id"),
        classified={"campaign": "string"},
    ),
    "lead_loads": TableSchema(
        {
            "period": "int",
            "product_id": "bigint",
            "load_kind": "int",
            "records": "string",
        }
    ),
    "client_log": TableSchema(
        {
            "branch_id": "bigint",
            "log_date": "string",
            **dict.fromkeys(LOG_MEASURES, "double"),
            "loaded_at": "timestamp_ntz",
        },
        optional=("branch_id", *LOG_MEASURES, "loaded_at"),
    ),
    "billing_entries": TableSchema(
        {
            "ot": "bigint",
            "client": "string",
            "service_year": "int",
            "service_month": "string",
            "portfolio": "string",
            "provision": "double",
            "invoiced": "double",
        },
        optional=("client", "portfolio", *LEDGER_VALUE_COLUMNS),
    ),
    "products": TableSchema({"product_id": "bigint", "product_name": "string"}),
    "work_orders": TableSchema({"product_id": "bigint", "ot": "bigint"}),
    "order_map": TableSchema({"ot": "bigint", "product": "string"}),
    "rate_responses": TableSchema(
        {
            "response_id": "bigint",
            "provider": "string",
            "requested_day": "date",
            "http_status": "int",
            "payload": "string",
        }
    ),
    "source_extracts": TableSchema(
        {
            "extract_id": "bigint",
            "source": "string",
            "headers": "array<string>",
            "cells": "array<array<string>>",
        }
    ),
}

# The six fact tables, keyed by the short source names used for workbooks and extracts.
SOURCE_TABLES = {
    "activity": "agent_activity",
    "sales": "agent_sales",
    "quality": "call_reviews",
    "leads": "lead_loads",
    "client_log": "client_log",
    "billing": "billing_entries",
}

# The report can still be generated if these tables are missing.
OPTIONAL_TABLES = ("call_reviews", "rate_responses")


def require_columns(
    table_name: str, columns: Sequence[str], required: Iterable[str]
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing."""
    missing = [column for column in required if column not in columns]
    if missing:
        raise MissingColumnsError(table_name, missing, columns)


def apply_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate that required columns exist and cast columns to their declared types.

    Extra columns are left unchanged, and missing optional columns are not added.
    """
    table_schema = TABLE_SCHEMAS[table_name]
    actual_types = dict(df.dtypes)
    require_columns(table_name, list(actual_types), table_schema.required(actual_types))
    casts = {
        column: _cast_column(F.col(column), actual_types[column], declared_type)
        for column, declared_type in {
            **table_schema.types,
            **table_schema.classified,
        }.items()
        if actual_types.get(column, declared_type) != declared_type
    }
    return df.withColumns(casts) if casts else df


def _cast_column(value: Column, actual_type: str, declared_type: str) -> Column:
    if actual_type == "string" and declared_type in ("int", "bigint", "double"):
        value = parse_number(value)
    return value.try_cast(declared_type)
