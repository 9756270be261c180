"""Business settings: feed layouts, exchange rates, labels, and the forecast and stock policies."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class FeedLayout:
    """Column mapping and format of a regional sales feed.

    `headers` maps each standard column to its source header. Region and currency are constant per
    feed and are never read from the source data.
    """

    code: str
    table: str
    region: str
    currency: str
    date_pattern: str
    headers: Mapping[str, str]
    other_headers: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """Map each standard column to its lowercase column name in the feed table."""
        return {name: header.lower() for name, header in self.headers.items()}


AU = FeedLayout(
    code="AU",
    table="feed_au",
    region="Australia",
    currency="AUD",
    date_pattern="yyyy-MM-dd",
    headers={
        "sku": "SKU_Code",
        "product_name": "Product",
        "category": "Category",
        "date": "Month",
        "units_sold": "Units_Sold",
        "local_price": "RRP",
        "local_revenue": "Revenue_AUD",
        "current_inventory": "Stock_on_Hand",
    },
    other_headers=("Region",),
)

EU = FeedLayout(
    code="EU",
    table="feed_eu",
    region="Europe",
    currency="EUR",
    date_pattern="d/M/yyyy",
    headers={
        "sku": "Item_Number",
        "product_name": "Item_Description",
        "category": "Product_Group",
        "date": "Reporting_Period",
        "units_sold": "Qty_Sold",
        "local_price": "Price_EUR",
        "local_revenue": "Net_Sales_EUR",
        "current_inventory": "Inventory_Units",
    },
    other_headers=("Market",),
)

US = FeedLayout(
    code="US",
    table="feed_us",
    region="USA",
    currency="USD",
    date_pattern="yyyy-MM-dd",
    headers={
        "sku": "product_id",
        "product_name": "product_description",
        "category": "product_category",
        "date": "period",
        "units_sold": "quantity",
        "local_price": "list_price_usd",
        "local_revenue": "net_revenue_usd",
        "current_inventory": "on_hand_units",
    },
    other_headers=("gross_revenue_usd", "discount_pct", "territory"),
)

FEEDS = (AU, EU, US)

# US dollars per unit of each reporting currency.
USD_RATES = {"AUD": 0.645, "EUR": 1.09, "USD": 1.0}

# Placeholder values that source feeds use for an unknown product category.
PLACEHOLDER_CATEGORIES = ("TBC", "UNKNOWN")

# Inventory risk bands, most severe first. The bounds are the exclusive upper limits of the first
# three bands, in months of coverage.
RISK_BOUNDS = (1, 2, 3)
RISK_LABELS = (
    "Critical - Stockout Risk",
    "High - Low Stock",
    "Medium - Monitor",
    "Healthy",
)
COLOURED_RISK_LABELS = (
    "🔴 Critical - Stockout Risk",
    "🟠 High - Low Stock",
    "🟡 Medium - Monitor",
    "🟢 Healthy",
)
UNKNOWN_RISK = "Unknown"

# Order urgency levels, most urgent first.
URGENCY_LEVELS = ("OVERDUE", "This Week", "This Month", "Upcoming", "Planned")


@dataclass(frozen=True)
class Policy:
    """Inventory policy parameters for order planning. Coverage is measured in months of demand."""

    as_of: dt.date = dt.date(2024, 12, 1)
    target_cover: float = 3.0
    safety_cover: float = 1.5
    cost_ratio: float = 0.40
    default_lead_weeks: int = 12
    default_moq: int = 50

    def __post_init__(self) -> None:
        if (
            min(
                self.target_cover,
                self.safety_cover,
                self.cost_ratio,
                self.default_lead_weeks,
            )
            < 0
        ):
            raise ValueError("Cover, cost ratio and lead time cannot be negative")
        if self.default_moq < 1:
            raise ValueError("The default minimum order quantity must be at least 1")


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast horizon, prediction interval and model hyperparameters.

    `flexibility` is the expected annual drift in the trend slope, as a fraction of mean demand.
    `harmonics` is the Fourier order of the seasonality; six can represent any monthly pattern.
    If `use_tuning` is set, jobs load both per series from the tuning results in their output
    directory.
    """

    horizon: int = 6
    interval_width: float = 0.80
    min_rows: int = 6
    flexibility: float = 0.05
    harmonics: int = 6
    use_tuning: bool = False

    def __post_init__(self) -> None:
        if min(self.horizon, self.min_rows, self.harmonics) < 1:
            raise ValueError("Horizon, minimum rows and harmonics must be at least 1")
        if not 0 < self.interval_width < 1:
            raise ValueError("The interval width must lie strictly between 0 and 1")
        if self.flexibility <= 0:
            raise ValueError("The trend flexibility must be positive")
