"""Tests for column functions, using edge cases and Python reference implementations."""

import math
import re
import sys
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfcast.functions import dates, money, numbers, stock, text
from tests.support import day

hypothesis_settings = settings(max_examples=5, deadline=None, database=None)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, data_type, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(function(F.col("x"))).collect()]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_cases(function, data_type, cases):
        assert dict(zip(cases, apply(function, data_type, cases), strict=True)) == cases

    return assert_cases


def test_strip_text_trims_unicode_whitespace(check):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - set(separators)
    )
    cases = {f"{spaces}a b{spaces}": "a b", spaces: "", "à": "à", None: None}
    one_sided_cases = {
        padded: "a" for space in spaces for padded in (f"a{space}", f"{space}a")
    }
    check(text.strip_text, "string", cases | one_sided_cases | {"": ""})


def test_title_case_starts_a_word_after_any_non_letter(check):
    cases = {
        "dry-bag 20l o'neil": "Dry-Bag 20L O'Neil",
        "ÉTUIS": "Étuis",
        "4x4 touring": "4X4 Touring",
        "Kids' Gear": "Kids' Gear",
        "McKay": "Mckay",
        "青Tarp Ⅷ": "青tarp Ⅷ",
        "": "",
        None: None,
    }
    check(text.title_case, "string", cases)


def test_placeholders_are_case_sensitive(check):
    cases = {
        "TBC": True,
        "UNKNOWN": True,
        "": True,
        None: True,
        "tbc": False,
        "Unknown": False,
    }
    check(text.is_bad_label, "string", cases)


def test_to_number_parses_only_decimal_strings(check):
    valid = {
        " 12 ": 12.0,
        "\u00a0-.5\t": -0.5,
        "+6.": 6.0,
        "12E+00": 12.0,
        "1e-2": 0.01,
    }
    invalid = [
        "1,000",
        "",
        ".",
        "NaN",
        "Infinity",
        "1d",
        "7f",
        "0x1p3",
        "1e",
        "1 2",
        "１２",
        "1e999",
    ]
    invalid += ["0X1P3", "-0x1p3", "1_000", "12\x00", None]
    check(numbers.to_number, "string", valid | dict.fromkeys(invalid))


@hypothesis_settings
@given(st.lists(st.text("0123456789.eE+- d", max_size=5), min_size=100))
def test_to_number_follows_the_decimal_grammar(apply, inputs):
    def parse_decimal(value):
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip()
        )
        return float(value) if is_decimal and math.isfinite(float(value)) else None

    assert apply(numbers.to_number, "string", inputs) == list(
        map(parse_decimal, inputs)
    )


def test_iso_date_parsing_is_strict(check):
    invalid = [
        "2023-3-02",
        "2023-02-29",
        "0000-01-01",
        "+12023-01-01",
        "2023-03-02 10:00",
        "2023",
        "",
    ]
    valid = {"\u30002024-02-29\n": day("2024-02-29")}
    check(
        lambda col: dates.parse_date(col, "yyyy-MM-dd"),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_day_first_dates_may_omit_leading_zeros(check):
    valid = dict.fromkeys(["02/03/2023", "2/3/2023"], day("2023-03-02"))
    invalid = [
        "31/02/2023",
        "2/3/23",
        "002/3/2023",
        "2/13/2023",
        "2023-03-02",
        "x\n2/3/2023",
        None,
    ]
    check(
        lambda col: dates.parse_date(col, "d/M/yyyy"),
        "string",
        valid | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    "pattern, good, padded",
    [
        ("yyyy-MM-dd", "2023-11-12", {}),
        ("d/M/yyyy", "12/11/2023", {" 2/11/2023": "2023-11-02"}),
    ],
)
def test_full_length_date_with_one_corrupt_character_parses_to_null(
    check, pattern, good, padded
):
    # The corrupted values are synthetic test data.
    corrupted = [
        good[:n] + char + good[n + 1 :] for n in range(10) for char in " T+-/.\0é"
    ]
    valid = {value: day(iso) for value, iso in ({good: "2023-11-12"} | padded).items()}
    check(
        lambda col: dates.parse_date(col, pattern),
        "string",
        dict.fromkeys(corrupted) | valid,
    )


def test_converts_excel_serial_numbers_to_dates(check):
    cases = dict.fromkeys([44652.0, 44652.9], day("2022-04-01"))
    cases |= {0.0: day("1899-12-30"), 1e30: None}
    check(dates.date_from_serial, "double", cases)


def test_shift_days_truncates_and_supports_years_beyond_9999(check):
    def shift_and_format(days):
        return dates.shift_days(lit(day("2024-12-01")), days).cast("string")

    cases = {
        1.9: "2024-12-02",
        -1.9: "2024-11-30",
        146_097 * 25.0: "+12024-12-01",
        None: None,
    }
    check(shift_and_format, "double", cases)
    with pytest.raises(
        PySparkException, match="No date lies this many days away: 1.0E300"
    ):
        check(shift_and_format, "double", {1e300: None})


def test_future_months_start_strictly_after_the_date(check):
    months = [day("2024-12-01"), day("2025-01-01")]
    cases = {day("2024-11-01"): months, day("2024-11-30"): months}
    check(lambda last_date: dates.next_month_starts(last_date, 2), "date", cases)


def test_scaled_and_exact_rounding_differ_near_ties(check):
    check(
        lambda x: numbers.round_scaled(x, 2),
        "double",
        {2.675: 2.68, 0.125: 0.12, None: None},
    )
    check(
        lambda x: numbers.round_exact(x, 2),
        "double",
        {2.675: 2.67, 0.125: 0.12, None: None},
    )


@pytest.mark.parametrize("digits", [1, 2])
def test_rounding_matches_numpy_and_python_on_all_thousandths(apply, digits):
    inputs = [
        n / 1000 + offset for n in range(-5_000, 15_000) for offset in (0, 123_456_789)
    ]
    scaled = apply(lambda x: numbers.round_scaled(x, digits), "double", inputs)
    exact = apply(lambda x: numbers.round_exact(x, digits), "double", inputs)
    assert scaled == np.round(inputs, digits).tolist()
    assert exact == [round(value, digits) for value in inputs]
    assert all(math.copysign(1, value) == 1 for value in scaled + exact if value == 0)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-999, 999), min_size=1, max_size=4), min_size=30))
def test_mean_of_tenths_matches_decimal_arithmetic(spark, groups):
    rows = [(n, tenths / 10) for n, group in enumerate(groups) for tenths in group]
    grouped = spark.createDataFrame(rows, "n int, x double").groupBy("n")
    result = dict(grouped.agg(numbers.mean_of_tenths(F.col("x"))).collect())
    for n, group in enumerate(groups):
        exact_mean = Decimal(sum(group)) / len(group) / 10
        assert result[n] == float(exact_mean.quantize(Decimal("0.1"), ROUND_HALF_UP))


def test_money_sum_has_no_floating_point_error(spark):
    amounts_df = spark.range(25).select(lit(0.1).alias("x"))
    x = F.col("x")
    result = amounts_df.agg(
        money.money_sum(x), money.money_sum(x, 0), money.money_sum(-x, 0)
    ).first()
    assert tuple(result) == (2.5, 3.0, -3.0)


def test_clipping_and_truncation_preserve_nulls(check):
    check(numbers.clip_at_zero, "double", {-3.2: 0.0, 2.5: 2.5, None: None})
    check(numbers.to_whole, "double", {-3.9: -3, 3.9: 3, None: None})
    with pytest.raises(PySparkException, match="Too large for a whole number.*1.0E30"):
        check(numbers.to_whole, "double", {1e30: None})


def test_usd_rate_is_null_for_unknown_currencies(check):
    cases = {"AUD": 0.645, "USD": 1.0, "usd": None, "CAD": None, None: None}
    check(money.usd_rate, "string", cases)


def test_risk_bands_exclude_their_upper_bound(check):
    cases = {
        None: "Unknown",
        -1.0: "Critical - Stockout Risk",
        1.0: "High - Low Stock",
        2.0: "Medium - Monitor",
        3.0: "Healthy",
    }
    check(stock.risk_band, "double", cases)


def test_urgency_levels_include_their_upper_bound(check):
    cases = {
        -1: "OVERDUE",
        0: "This Week",
        7: "This Week",
        8: "This Month",
        30: "This Month",
    }
    check(
        lambda days: stock.order_urgency(lit(True), days),
        "int",
        cases | {31: "Upcoming"},
    )
    check(lambda days: stock.order_urgency(lit(False), days), "int", {-1: "Planned"})
