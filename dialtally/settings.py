"""Immutable settings that define the business rules for the reported account."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple


class Campaign(NamedTuple):
    """A group of products sold together, and its family in the report filters."""

    name: str
    family: str
    product_ids: tuple[int, ...]


class ClientCountMapping(NamedTuple):
    """Maps a product to the client log's count and amount measures that confirm its sales."""

    product: str
    ops: str
    amount: str


class Tariff(NamedTuple):
    """Unit price in pesos for each operation that the client reports in ``measure``."""

    product: str
    measure: str
    price: float


class IndexedFee(NamedTuple):
    """A per-operation fee in index units plus a share of the sales amount."""

    series: str
    ops: str
    amount: str
    units_per_op: float
    amount_share: float


class Scenario(NamedTuple):
    """What-if multipliers for attempts and the three funnel conversion rates."""

    scenario: str
    attempts: float
    contact_rate: float
    commit_rate: float
    close_rate: float


class BlendConfig(NamedTuple):
    """Blend weights for the month-end projection, as a function of month progress.

    The run-rate weight increases by ``run_slope`` per unit of progress, up to ``run_cap``. The
    seasonal weight starts at ``seasonal_start`` and decays to zero at progress ``seasonal_until``.
    The remaining weight is assigned to the previous month.
    """

    run_slope: float = 1.2
    run_cap: float = 0.85
    seasonal_start: float = 0.15
    seasonal_until: float = 0.7
    seasonal_cap: float = 1.25
    default_month_days: float = 20.0


# Product IDs assigned to each campaign.
CAMPAIGNS = (
    Campaign("AVANCE", "AVANCE", (325, 333, 585)),
    Campaign("REFINANCIAMIENTO", "REFINANCIAMIENTO", (569, 588, 589, 760, 761, 762)),
    Campaign("TDC ADICIONAL", "TDC", (444,)),
    Campaign("TDC TITULAR", "TDC", (499, 740, 784, 785)),
)

# Maps source-system aliases to canonical campaign and product names.
CAMPAIGN_ALIASES = {
    "AVANCE EXTERNO": "AVANCE",
    "PAGO FLEXIBLE": "REFINANCIAMIENTO",
    "TC TITULAR": "TDC TITULAR",
    "TC ADICIONAL": "TDC ADICIONAL",
    "PLAN ZERO": "PLAN ZERO OPERA",
    "SEGUROS DESGRAVAMEN AVANCE": "SEG. DESGRAVAMEN",
}

# Raw sales labels included in the report.
SALES_LABELS = (
    "AVANCE",
    "REFINANCIAMIENTO",
    "TDC",
    "TDC TITULAR",
    "TDC ADICIONAL",
    "TC TITULAR",
    "TC ADICIONAL",
)

# Client products that are out of scope for this account.
DENIED_ACTIVITY_PRODUCTS = (257, 288, 321, 685, 763, 872, 879)
DENIED_LEAD_PRODUCTS = (
    27,
    36,
    201,
    221,
    222,
    321,
    685,
    735,
    742,
    763,
    786,
    792,
    848,
    872,
)

# Client log measures for each billed product. Cards have no amount, so the count is used for both.
CLIENT_COUNTS = (
    ClientCountMapping("AVANCE", "advance_ops", "advance_amount"),
    ClientCountMapping("REFINANCIAMIENTO", "refi_ops", "refi_amount"),
    ClientCountMapping("TDC TITULAR", "card_main", "card_main"),
    ClientCountMapping("TDC ADICIONAL", "card_extra", "card_extra"),
    ClientCountMapping("PLAN ZERO PER", "plan_zero_ops", "per_ops"),
)

# Price list, in the line-item order of the monthly statement.
TARIFFS = (
    Tariff("AVANCE", "advance_ops", 15438.801056),
    Tariff("SEG. DESGRAVAMEN", "insurance_ops", 12973.7824),
    Tariff("REFINANCIAMIENTO", "refi_ops", 15197.5697895),
    Tariff("PLAN ZERO OPERA", "plan_zero_ops", 24123.12665),
    Tariff("PLAN ZERO PER", "per_ops", 38597.00264),
    Tariff("TDC TITULAR", "card_main", 28947.75198),
    Tariff("TDC ADICIONAL", "card_extra", 33772.37731),
    Tariff("TC DIGITAL", "card_digital", 33772.37731),
    Tariff("TC TSYS", "card_other", 0.0),
)

# Monthly fees in pesos, billed regardless of sales.
FIXED_FEES = {"back office": 8_000_000, "web channel": 10_000_000}

# Fees linked to the inflation index.
INDEXED_FEES = (
    IndexedFee("refi", "refi_ops", "refi_amount", 0.315, 0.01),
    IndexedFee("advance", "advance_ops", "advance_amount", 0.32, 0.0125),
)

# Default what-if scenarios, used unless the caller provides a scenario table.
SCENARIOS = (
    Scenario("more_attempts", 1.1, 1.0, 1.0, 1.0),
    Scenario("better_contact", 1.0, 1.05, 1.0, 1.0),
    Scenario("better_commit", 1.0, 1.0, 1.15, 1.0),
    Scenario("weaker_close", 1.0, 1.0, 1.0, 0.9),
    Scenario("all_levers", 1.05, 1.05, 1.05, 1.05),
)

_RECORD_TYPES = {
    "campaigns": Campaign,
    "client_counts": ClientCountMapping,
    "tariffs": Tariff,
    "indexed_fees": IndexedFee,
    "scenarios": Scenario,
}


@dataclass(frozen=True)
class Settings:
    """Run date, scope, prices and thresholds. Derive variants with ``dataclasses.replace``."""

    run_date: date
    window_months: int = 12
    date_formats: tuple[str, ...] = ()

    client_name: str = "ACME"
    work_orders: tuple[int, ...] = (101, 102, 103, 104, 105, 106, 107, 108)
    load_kinds: tuple[int, ...] = (1, 7)
    denied_activity_products: tuple[int, ...] = DENIED_ACTIVITY_PRODUCTS
    denied_lead_products: tuple[int, ...] = DENIED_LEAD_PRODUCTS

    campaigns: tuple[Campaign, ...] = CAMPAIGNS
    campaign_aliases: Mapping[str, str] = field(default_factory=CAMPAIGN_ALIASES.copy)
    sales_labels: tuple[str, ...] = SALES_LABELS
    card_family: str = "TDC"
    unlisted_campaigns: tuple[str, ...] = ("CONSUMO", "TDC")
    unlisted_products: tuple[str, ...] = ("PLAN ZERO PER",)

    client_counts: tuple[ClientCountMapping, ...] = CLIENT_COUNTS
    tariffs: tuple[Tariff, ...] = TARIFFS
    fixed_fees: Mapping[str, int] = field(default_factory=FIXED_FEES.copy)
    indexed_fees: tuple[IndexedFee, ...] = INDEXED_FEES
    plausible_rates: tuple[float, float] = (10_000.0, 200_000.0)
    rate_lookback_days: int = 7

    blend: BlendConfig = field(default_factory=BlendConfig)
    publish_seasonal: bool = False
    scenarios: tuple[Scenario, ...] = SCENARIOS
    alert_threshold: float = 0.1
    late_after_days: int = 7
    shift_units_per_hour: int | None = None

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON. Omitted fields use their defaults."""

        def parse_field(name: str, value: Any) -> Any:
            if name == "run_date":
                return date.fromisoformat(value)
            if name == "blend":
                return BlendConfig(**value)
            if name in _RECORD_TYPES:
                return tuple(_RECORD_TYPES[name](**record) for record in value)
            return tuple(value) if isinstance(value, list) else value

        return cls(**{name: parse_field(name, value) for name, value in values.items()})

    def month_start(self, offset: int) -> date:
        """Return the first day of the month ``offset`` months from the run date."""
        year, month = divmod(
            self.run_date.year * 12 + self.run_date.month - 1 + offset, 12
        )
        return date(year, month + 1, 1)

    def period(self, offset: int = 0) -> int:
        """Return the period (yyyyMM) ``offset`` months from the run date."""
        start = self.month_start(offset)
        return start.year * 100 + start.month

    @property
    def first_day(self) -> date:
        """First day of the rolling window. The window has no upper bound."""
        return self.month_start(-self.window_months)

    @property
    def first_period(self) -> int:
        """First month of the rolling window."""
        return self.period(-self.window_months)

    @property
    def campaign_products(self) -> list[int]:
        """IDs of all products assigned to a campaign."""
        return sorted(
            product for campaign in self.campaigns for product in campaign.product_ids
        )

    @property
    def activity_products(self) -> list[int]:
        """IDs of the products included in activity reporting."""
        return sorted(set(self.campaign_products) - set(self.denied_activity_products))

    @property
    def agent_campaigns(self) -> list[str]:
        """All campaign labels that can appear in conformed activity or sales data."""
        sales_campaigns = {
            self.campaign_aliases.get(label, label) for label in self.sales_labels
        }
        return sorted(sales_campaigns | {campaign.name for campaign in self.campaigns})

    @property
    def indexed_measures(self) -> list[str]:
        """Client log measures required for index-linked billing."""
        return [
            measure for fee in self.indexed_fees for measure in (fee.ops, fee.amount)
        ]


# The library never derives the run date from the system clock, so runs are reproducible.
DEFAULT_SETTINGS = Settings(run_date=date(2026, 3, 10))
