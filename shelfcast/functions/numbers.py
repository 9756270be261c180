"""Numeric parsing, clipping and the three rounding rules used for planning metrics.

Spark's `round` and `bround` use a double's shortest decimal representation, so they match none of
these rules. For 2.675, stored as 2.67499999..., `round_scaled` gives 2.68 and `round_exact` 2.67.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    floor,
    lit,
    nanvl,
    raise_error,
    regexp_extract,
    rint,
    signum,
    struct,
    to_json,
    when,
)

from shelfcast.functions.text import has_edge_chars_in_range

_PADDED_DECIMAL = r"(?U)\A\s*([0-9.eE+-]+)\s*\z"


def to_number(cell: Column) -> Column:
    """Parse decimal or scientific notation, ignoring surrounding whitespace; null if invalid.

    A plain cast would also accept `NaN`, `Infinity`, `7d` and hexadecimal literals.
    """
    is_safe_to_cast = (
        has_edge_chars_in_range(cell, "0", "9")
        & ~cell.startswith("0x")
        & ~cell.startswith("0X")
    )
    text = when(is_safe_to_cast, cell).otherwise(
        regexp_extract(cell, _PADDED_DECIMAL, 1)
    )
    return finite_or_null(text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on infinity times zero being NaN."""
    return nanvl(value + value * 0, lit(None))


def round_scaled(value: Column, digits: int = 0) -> Column:
    """Scale by a power of ten in double precision, round half to even and scale back."""
    scale = 10.0**digits
    return _normalise_negative_zero(rint(value * scale) / scale)


def round_exact(value: Column, digits: int) -> Column:
    """Round the exact binary value half to even, matching Python's `round`.

    Scaling error only matters when the product lands exactly on a tie. Splitting the value into
    high and low parts, whose products are exact, recovers which side the true product is on.
    """
    scale = 10.0**digits
    scaled = value * scale
    nearest = rint(scaled)
    high_part = value.cast("float").cast("double")
    scaling_error = (high_part * scale - scaled) + (value - high_part) * scale
    is_false_tie = (F.abs(scaled - nearest) == 0.5) & (scaling_error != 0)
    rounded = when(is_false_tie, scaled + signum(scaling_error) / 2).otherwise(nearest)
    return _normalise_negative_zero(rounded / scale)


def mean_of_tenths(value: Column) -> Column:
    """Aggregate function: exact mean of one-decimal values, rounded half away from zero to 0.1."""
    tenths = avg(rint(value * 10))
    return _normalise_negative_zero(signum(tenths) * floor(F.abs(tenths) + 0.5) / 10)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def to_whole(value: Column, *row_key: str) -> Column:
    """Truncate to a bigint. Overflow fails the job with an error that includes the `row_key`."""
    row_json = to_json(struct(*row_key, value.alias("figure")))
    overflow_error = raise_error(
        concat(lit("Too large for a whole number: "), row_json)
    )
    return when(F.abs(value) >= 2.0**63, overflow_error).otherwise(value).cast("long")


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: sum the values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def _normalise_negative_zero(value: Column) -> Column:
    return value + 0.0
