"""Catalog of named queries that run against a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dialtally.plans import (
    agent_models,
    audit,
    billing,
    campaigns,
    client_log,
    conformed,
    extracts,
    forecasts,
    levers,
    quality,
    reconciliation,
    report,
    restatements,
    sales,
    standings,
    workforce,
)

TOPICS = (
    conformed,
    campaigns,
    sales,
    standings,
    workforce,
    quality,
    client_log,
    reconciliation,
    levers,
    billing,
    forecasts,
    agent_models,
    audit,
    extracts,
    report,
    restatements,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``TOPICS`` that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }
