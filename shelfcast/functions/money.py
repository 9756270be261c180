"""Currency conversion and exact aggregation of monetary amounts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    rint,
    try_element_at,
    when,
)

from shelfcast.functions.numbers import round_exact, round_scaled
from shelfcast.settings import USD_RATES


def usd_rate(currency: Column, rates: Mapping[str, float] = USD_RATES) -> Column:
    """Look up the exchange rate in USD per unit of `currency`; null if there is no rate."""
    map_args = (
        lit(item) for code, rate in rates.items() for item in (code, float(rate))
    )
    return try_element_at(create_map(*map_args), currency)


def convert_to_usd(amount_col: str, rates: Mapping[str, float] = USD_RATES) -> Column:
    """Convert `amount_col` from the row's `currency` to USD, rounded to cents."""
    return round_scaled(col(amount_col) * usd_rate(col("currency"), rates), 2)


def to_cents(dollars: Column) -> Column:
    """Convert dollars to whole decimal cents, so sums do not depend on row order or table size."""
    cents = rint(dollars * 100)
    decimal_type = "decimal(38,0)"
    # Casting via bigint is several times faster and covers all realistic amounts.
    return when(
        F.abs(cents) < 2.0**53, cents.cast("long").cast(decimal_type)
    ).otherwise(cents.cast(decimal_type))


def to_dollars(cents: Column, digits: int = 2) -> Column:
    """Convert decimal cents to dollars as a double, rounding half away from zero."""
    if digits >= 2:
        return cents.cast("double") / 100
    return F.round(cents / 100, digits).cast("double")


def money_sum(dollars: Column, digits: int = 2) -> Column:
    """Aggregate function: sum dollar amounts exactly, in cents; null if all inputs are null."""
    return to_dollars(F.sum(to_cents(dollars)), digits)


def money_sum_or_zero(dollars: Column) -> Column:
    """Aggregate function: like `money_sum`, but return 0 for empty or all-null input."""
    return coalesce(money_sum(dollars), lit(0.0))


def net_revenue(units: Column, price: Column, discount_pct: Column) -> Column:
    """Compute revenue after discount. The gross amount is rounded to cents before discounting."""
    gross = round_exact(units * price, 2)
    return round_scaled(gross * (1 - discount_pct / 100), 2)
