"""Randomly generated source tables of edge-case values. All malformed text is synthetic.

Low-cardinality agents, branches and values produce many ties, duplicates, gaps and
non-positive sums.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from dialtally.sources.layouts import LOG_MEASURES
from tests import builders

AGENTS = [
    "ana",
    " ANA\t",
    "Íñigo\xa0",
    "ÍÑIGO",
    "　bo",
    "Zoe",
    "ALL",
    "e f",
    "",
    " ",
    None,
]
AGENTS += [f"agent{number}" for number in range(12)] + ["AUTODIAL"] * 10
PERIODS = [202510, 202512, 202601, 202602, 202603] * 4 + [
    202502,
    202503,
    202702,
    202513,
    0,
    None,
]
PRODUCTS = [325, 325, 333, 444, 499, 569, 589, 762, 785, 27, 1101, 2001, None]
COUNTS = [0, 0, 1, 1, 2, 3, 5, 8, 40, 120, -1, -40, None]
DOUBLES = [
    0.0,
    1.0,
    2.0,
    3.0,
    7.5,
    0.25,
    300.0,
    -1.75,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
NUMBERS = [
    "0",
    "7",
    "1200",
    "3.7",
    "-3.7",
    "+5",
    "2E+3",
    ".5",
    "5.",
    " 12\xa0",
    "1e-3",
    "100000",
]
NUMBERS += [
    "1e15",
    "1e999",
    "7d",
    "NaN",
    "Infinity",
    "0x10",
    "1.250.000",
    "12,5",
    "١٢",
    "",
    None,
]
SCORES = [
    "80",
    "90",
    "100",
    "87.125",
    "-0.005",
    "70.5 ",
    "1e2",
    "1e9",
    "87,5",
    "n/a",
    None,
]
BAD_DAYS = [
    "2025-02-30",
    "17/06/2025",
    "2026-1-5",
    "0000-01-01",
    "sin fecha",
    "45812",
    "",
    None,
]
LABELS = [
    "AVANCE",
    "avance  ",
    "Refinanciamiento",
    "TDC",
    "tdc",
    "TC Titular",
    "TDC ADICIONAL",
]
LABELS += [" AVANCE", "AVANCE\t", "Pago\xa0 Flexible", "plan  zero", "nan", "", None]
MONTHS = [
    "1. Enero",
    "02",
    " 03-Mar",
    "3.0",
    "10",
    "012",
    "12",
    "13",
    "0",
    "9" * 20,
    "Marzo",
    None,
]
CLIENTS = ["Banco Acme", "ACME", "acmebank", "Other", None]
PORTFOLIOS = ["North", "north", " North ", "", "\xa0", "x" * 1200, None]
HEADERS = {
    "client_log": [
        "FECHA",
        " FECHA\xa0",
        "fecha",
        "AVANCE\xa0EXTERNO Nro. Op.",
        "avance externo monto",
        "SEGUROS DESGRAVAMEN AVANCE Nro. Op.",
        "PAGO FLEXIBLE Nro. Operaciones",
        "REFINANCIAMIENTO Monto",
        "PLAN ZERO Nro.",
        "TC TITULAR",
        "TDC TITULAR",
        None,
    ],
    "billing": [
        "OT",
        "CLIENTE",
        "año del servicio",
        "MES_DEL_SERVICIO",
        "CAMPAÑA",
        "NOMBRE CARTERA",
        "IMPTE PROVISION ($)",
        "IMPTE FACT. REAL",
        None,
    ],
    "leads": ["PERIODO", "TOTAL_REGISTROS", "nREGISTROS"],
    "other": ["FECHA"],
}


def write(folder: Path, seed: int = 1) -> str:
    """Write all source tables and return their directory."""
    return builders.write_tables(folder, **draw(seed))


def draw(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    rng = Random(seed)
    days = [date(2025, 10, 1) + timedelta(rng.randrange(160)) for _ in range(45)]
    days += [date(2024, 12, 31), date(2025, 1, 4), date(2025, 2, 28), date(2025, 3, 1)]
    raw_dates = [
        rng.choice(["{}", "{}", "{} 23:59:59", "\xa0{}", " {}x"]).format(d)
        for d in days
    ]
    raw_dates += BAD_DAYS
    load_times = [
        datetime(2026, month, day, 3) for month in (1, 2, 3) for day in (1, 10)
    ]
    load_times.append(datetime(2025, 12, 1))

    def generate_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {key: rng.choice(pool) for key, pool in choices.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    person_ids = [*range(40), *[None] * 1000]
    return {
        "agent_activity": generate_rows(
            900,
            agent_code=AGENTS,
            period=PERIODS,
            work_date=raw_dates,
            person_id=person_ids,
            product_id=PRODUCTS,
            committed_amount=NUMBERS,
            loaded_at=load_times,
            **dict.fromkeys(("attempts", "contacts", "commitments"), COUNTS),
            **dict.fromkeys(("shift", "talk", "available", "aht"), DOUBLES),
        ),
        "agent_sales": generate_rows(
            500,
            agent_code=[*AGENTS, "seller", "Seller "],
            period=[*PERIODS, 202507],
            campaign=LABELS,
            units=COUNTS,
            amount=NUMBERS,
        ),
        "call_reviews": generate_rows(
            400,
            call_id=[1, 2, 3, None],
            person_id=person_ids,
            agent_code=[*AGENTS, "reviewed"],
            called_at=raw_dates,
            period=PERIODS,
            cycle=[1, 2, 10, -1, None],
            score=SCORES,
            product_id=PRODUCTS,
        ),
        "lead_loads": generate_rows(
            200,
            period=PERIODS,
            product_id=PRODUCTS,
            load_kind=[1, 7, 2, None],
            records=NUMBERS,
        ),
        "client_log": generate_rows(
            250,
            branch_id=[1, 1, 1, 1, 1, 1, 2, 2, *range(3, 12)],
            log_date=raw_dates,
            loaded_at=load_times,
            **dict.fromkeys(LOG_MEASURES, DOUBLES),
        ),
        "billing_entries": generate_rows(
            700,
            ot=[101, 102, 103, 104, 105, 106, 199, None],
            client=CLIENTS,
            service_year=[2025, 2025, 2026, 2026, 2026, 25, 0, 10000, None],
            service_month=MONTHS,
            portfolio=PORTFOLIOS,
            provision=DOUBLES,
            invoiced=DOUBLES,
        ),
        "rate_responses": _generate_responses(rng),
        "source_extracts": [
            _generate_extract(rng, index, raw_dates) for index in range(60)
        ],
        **_make_lookup_tables(),
    }


def _make_lookup_tables() -> dict[str, list[dict]]:
    names = [
        (325, "ACME a"),
        (325, "acme b"),
        (444, None),
        (499, "Acme"),
        (569, "x Acme"),
    ]
    names += [
        (589, "Other"),
        (27, "ACME"),
        (1101, "ACME"),
        (2001, "Other"),
        (None, "ACME"),
    ]
    orders = [
        (325, 104),
        (333, 199),
        (444, 102),
        (499, 101),
        (569, 103),
        (569, 103),
        (589, None),
    ]
    orders += [(762, 103), (762, 106), (785, 101), (1101, 105), (None, 104)]
    order_map = {
        0: "avance",
        101: "Tc Titular",
        102: "tdc adicional ",
        103: "Pago\xa0 Flexible",
    }
    order_map |= {
        104: " avance externo",
        105: "Plan Zero  Per",
        106: "unheard of",
        107: "TC Digital",
    }
    return {
        "products": [{"product_id": key, "product_name": name} for key, name in names],
        "work_orders": [{"product_id": key, "ot": ot} for key, ot in orders],
        "order_map": [
            {"ot": ot, "product": product} for ot, product in order_map.items()
        ],
    }


def _generate_responses(rng: Random) -> list[dict]:
    values = [
        "39000.5",
        " 39100.25 ",
        "40.844,79",
        "40.844",
        "10000",
        "200000",
        "NaN",
        "",
    ]
    templates = [builders.make_primary_response(value) for value in values]
    templates += [
        builders.make_secondary_response(value)
        for value in (39500.75, "39600,5", 3, "1.000,5")
    ]
    templates += [
        builders.make_primary_response(http_status=500),
        builders.make_primary_response(http_status=None, payload=None),
        builders.make_primary_response(
            payload='{"Series": {"Obs": [{"value": "39000"}'
        ),
        builders.make_primary_response(
            payload='{"Series": {"Obs": [{"value": "39000"}]}} and more'
        ),
        builders.make_primary_response(payload='{"Series": {"Obs": []}}'),
        builders.make_primary_response(provider="tertiary"),
        builders.make_secondary_response(
            1, payload='{"serie": [{"valor": 39700, "fecha": "soon"}]}'
        ),
    ]
    days = [date(2026, 3, 14) - timedelta(rng.randrange(120)) for _ in range(70)]
    responses = [
        rng.choice(templates) | {"response_id": response_id, "requested_day": day}
        for response_id, day in enumerate(days)
    ]
    effective_rate_fields = {"response_id": 70, "requested_day": date(2026, 3, 3)}
    return [
        *responses,
        builders.make_primary_response("39876.54", **effective_rate_fields),
    ]


def _generate_extract(
    rng: Random, extract_id: int, raw_dates: list[str | None]
) -> dict:
    source = rng.choice(["client_log", "billing", "billing", "leads", "other"])
    headers = [header for header in HEADERS[source] if rng.random() < 0.85]
    rng.shuffle(headers)
    pools = {
        "FECHA": raw_dates,
        " FECHA\xa0": raw_dates,
        "OT": ["101", "103.9", "104", "199", "x"],
        "CLIENTE": CLIENTS,
        "año del servicio": ["2025", "2026", "2026.5", "25", "1e14"],
        "MES_DEL_SERVICIO": MONTHS,
        "NOMBRE CARTERA": PORTFOLIOS,
    }
    rows = [
        [rng.choice(pools.get(header, NUMBERS)) for header in headers]
        for _ in range(12)
    ]
    cells = [*rows, rows[0], rows[1][:3], [], None] if extract_id % 10 else []
    return {
        "extract_id": extract_id,
        "source": source,
        "headers": headers,
        "cells": cells,
    }
