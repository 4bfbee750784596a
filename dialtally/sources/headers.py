"""Map the source systems' inconsistent Spanish headers to raw schema columns.

Each field has an ordered list of rules. The first rule that matches any header is used, and it
selects the leftmost match. The same rules apply to tables, where headers are column names, and to
extracts and workbooks, where headers are stored as data and vary between records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.text import WHITE_SPACE, clean_header
from dialtally.sources.layouts import TABLE_SCHEMAS


@dataclass(frozen=True)
class ExactMatch:
    """Matches a header equal to ``text`` (case-sensitive)."""

    text: str

    def accepts(self, header: str) -> bool:
        """Return whether the column name matches this rule."""
        return header == self.text

    def position(self) -> Column:
        """Return the 1-based index of a record's first matching header, or 0 if none matches."""
        return F.array_position("headers", self.text)


class CaseInsensitiveMatch(ExactMatch):
    """Matches a header equal to ``text``, ignoring case. ``text`` must be uppercase."""

    def accepts(self, header: str) -> bool:
        """Return whether the column name matches this rule."""
        return header.upper() == self.text

    def position(self) -> Column:
        """Return the 1-based index of a record's first matching header, or 0 if none matches."""
        return F.array_position("upper_headers", self.text)


class TokenMatch:
    """Matches a header that, when uppercased, contains all ``tokens`` and none of ``without``."""

    def __init__(self, *tokens: str, without: Sequence[str] = ()):
        self.expected = {**dict.fromkeys(tokens, True), **dict.fromkeys(without, False)}

    def accepts(self, header: str) -> bool:
        """Return whether the column name matches this rule."""
        return all(
            (token in header.upper()) == present
            for token, present in self.expected.items()
        )

    def position(self) -> Column:
        """Return the 1-based index of a record's first matching header, or 0 if none matches."""

        def is_match(header: Column) -> Column:
            checks = (
                header.contains(token) == present
                for token, present in self.expected.items()
            )
            return reduce(and_, checks)

        return F.array_position(F.transform("upper_headers", is_match), True)


Rules = Sequence[ExactMatch | TokenMatch]

# Rules for matching source-system headers, by table and raw column.
HEADER_RULES: dict[str, dict[str, Rules]] = {
    "agent_activity": {
        "ot": [ExactMatch("OT")],
        "period": [ExactMatch("PERIODO")],
        "work_date": [CaseInsensitiveMatch("FECHA")],
        "agent_code": [CaseInsensitiveMatch("CODIGO_USUARIO")],
        "product_id": [CaseInsensitiveMatch("ID_PRODUCTO")],
        "attempts": [ExactMatch("GESTIONES_Q")],
        "contacts": [ExactMatch("EFECTIVOS_Q")],
        "commitments": [ExactMatch("COMPROMISOS_GENERADOS_Q")],
        "committed_amount": [ExactMatch("COMPROMISO_GENERADOS_MONTO")],
        "shift": [CaseInsensitiveMatch("TURNO")],
        "talk": [CaseInsensitiveMatch("HABLADO")],
        "available": [CaseInsensitiveMatch("DISPONIBLE")],
        "aht": [CaseInsensitiveMatch("TMO")],
        "campaign": [ExactMatch("TIPO")],
    },
    "agent_sales": {
        "agent_code": [CaseInsensitiveMatch("CODIGO_USUARIO")],
        "period": [CaseInsensitiveMatch("PERIODO")],
        "campaign": [CaseInsensitiveMatch("TIPO")],
        "units": [CaseInsensitiveMatch("Q")],
        "amount": [CaseInsensitiveMatch("MONTO")],
    },
    "call_reviews": {
        "call_id": [CaseInsensitiveMatch("ID_GESTION")],
        "agent_code": [CaseInsensitiveMatch("USUARIO_AGENTE")],
        "called_at": [CaseInsensitiveMatch("FECHA_GESTION")],
        "period": [CaseInsensitiveMatch("MES")],
        "cycle": [CaseInsensitiveMatch("CICLO")],
        "score": [CaseInsensitiveMatch("NOTA")],
        "product_id": [CaseInsensitiveMatch("ID_PRODUCTO")],
        "campaign": [CaseInsensitiveMatch("TIPO")],
    },
    "lead_loads": {
        "period": [ExactMatch("PERIODO")],
        "product_id": [CaseInsensitiveMatch("ID_PRODUCTO")],
        "load_kind": [CaseInsensitiveMatch("ID_CARGA_ARCHIVO")],
        "records": [TokenMatch("NREGISTROS"), TokenMatch("REGISTROS")],
    },
    "client_log": {
        "log_date": [ExactMatch("FECHA")],
        "advance_ops": [
            TokenMatch("NRO", without=["SEGUROS"]),
            TokenMatch("AVANCE EXTERNO", "NRO"),
        ],
        "advance_amount": [
            TokenMatch("AVANCE", "MONTO", without=["SEGUROS"]),
            TokenMatch("AVANCE EXTERNO", "MONTO"),
        ],
        "insurance_ops": [
            TokenMatch("SEGUROS", "NRO"),
            TokenMatch("DESGRAVAMEN", "NRO"),
        ],
        "refi_ops": [
            TokenMatch("PAGO FLEXIBLE", "NRO"),
            TokenMatch("REFINANCIAMIENTO", "NRO"),
        ],
        "refi_amount": [
            TokenMatch("PAGO FLEXIBLE", "MONTO"),
            TokenMatch("REFINANCIAMIENTO", "MONTO"),
        ],
        "plan_zero_ops": [TokenMatch("PLAN ZERO", "NRO")],
        "per_ops": [TokenMatch("PER", "NRO")],
        "card_main": [TokenMatch("TDC", "TITULAR"), TokenMatch("TC", "TITULAR")],
        "card_extra": [TokenMatch("TDC", "ADICIONAL"), TokenMatch("TC", "ADICIONAL")],
        "card_digital": [TokenMatch("TDC", "DIGITAL"), TokenMatch("TC", "DIGITAL")],
        "card_other": [TokenMatch("TC", "TSYS")],
    },
    "billing_entries": {
        "ot": [ExactMatch("OT")],
        "client": [ExactMatch("CLIENTE")],
        "service_year": [
            TokenMatch("AÑO DEL SERVICIO"),
            TokenMatch("ANO DEL SERVICIO"),
            TokenMatch("ANO_DEL_SERVICIO"),
            TokenMatch("AÑO_DEL_SERVICIO"),
        ],
        "service_month": [
            TokenMatch("MES DEL SERVICIO"),
            TokenMatch("MES_DEL_SERVICIO"),
        ],
        "portfolio": [
            TokenMatch("CARTERA"),
            TokenMatch("CAMPAÑA"),
            TokenMatch("CAMPANA"),
        ],
        "provision": [TokenMatch("IMPTE PROVISION"), TokenMatch("IMPTE_PROVISION")],
        "invoiced": [TokenMatch("IMPTE FACT. REAL"), TokenMatch("IMPTE_FACT_REAL")],
    },
    "products": {
        "product_id": [ExactMatch("ID_PRODUCTO")],
        "product_name": [ExactMatch("NOMBRE_PRODUCTO")],
    },
    "work_orders": {
        "product_id": [ExactMatch("ID_PRODUCTO")],
        "ot": [ExactMatch("OT")],
    },
    "order_map": {"ot": [ExactMatch("OT")], "product": [ExactMatch("Producto")]},
}


def with_clean_headers(df: DataFrame) -> DataFrame:
    """Clean the ``headers`` array and add ``upper_headers``, as required by ``find_header``."""
    cleaned_df = df.withColumn("headers", F.transform("headers", clean_header))
    return cleaned_df.withColumn("upper_headers", F.transform("headers", F.upper))


def find_header(rules: Rules) -> Column:
    """Return the 1-based header index from the first matching rule, or null if none matches."""
    return F.coalesce(*(F.nullifzero(rule.position()) for rule in rules)).cast("int")


def resolve_column_mapping(columns: Sequence[str], table_name: str) -> dict[str, str]:
    """Map the raw schema columns of ``table_name`` to the matching source columns.

    A column that already has a raw schema name maps to itself, so callers can override the rules
    by renaming a column beforehand.
    """
    declared_types = {
        **TABLE_SCHEMAS[table_name].types,
        **TABLE_SCHEMAS[table_name].classified,
    }
    mapping = {column: column for column in columns if column in declared_types}
    headers = {
        column: column.replace("\xa0", " ").strip(WHITE_SPACE)
        for column in columns
        if column not in declared_types
    }
    for field, rules in HEADER_RULES.get(table_name, {}).items():
        matches = [
            column
            for rule in rules
            for column in headers
            if rule.accepts(headers[column])
        ]
        if matches:
            mapping.setdefault(field, matches[0])
    return mapping


def rename_to_raw_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rename source columns to their raw schema names, preserving unmapped columns."""
    mapping = resolve_column_mapping(df.columns, table_name)
    if all(field == column for field, column in mapping.items()):
        return df
    unmapped = [
        _quote_column(column) for column in df.columns if column not in mapping.values()
    ]
    mapped = [_quote_column(column).alias(field) for field, column in mapping.items()]
    return df.select(*mapped, *unmapped)


def _quote_column(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")
