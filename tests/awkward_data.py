"""Generate small edge-case input tables with many nulls, ties, duplicates and malformed values.

All data, including the corrupted text, is synthetic.
"""

import datetime as dt
import random

from shelfcast.settings import FEEDS
from tests.support import (
    make_feed_row,
    forecast_rows,
    month,
    position,
    make_history_row,
    update,
    write_tables,
)

SKUS = ["A", "a", "B", "Ü", "青", "😀", "ｚ", *(f"P{n}" for n in range(9))]
REGIONS = {
    "Australia": "AUD",
    "Europe": "EUR",
    "USA": "USD",
    "Canada": "CAD",
    "Chile": "USD",
}
NAMES = [
    "Tarp",
    "tarp",
    " Tarp ",
    'Pot 11", big',
    "L\\R",
    "two\r\nlines",
    "青 😀",
    "",
    None,
]
CATEGORIES = [
    "Tarps",
    "tarps",
    "cook-SETS",
    "étuis",
    "4x4",
    "TBC",
    "tbc",
    "UNKNOWN",
    "",
    None,
]
NUMBER_CELLS = [
    *(
        "0",
        "0",
        "-0",
        "1",
        "2.5",
        "3.5",
        "7",
        "10",
        "12",
        "40",
        "-3",
        "+8",
        ".5",
        "6.",
        "2.675",
    ),
    *(
        "12E+00",
        "1e-1",
        "1,200",
        "NaN",
        "inf",
        "7d",
        "0x10",
        "n/a",
        "-",
        "1e999",
        "",
        None,
    ),
]
BAD_DATES = [
    "2023-02-30",
    "31/2/2023",
    "2023-1-01",
    "001/3/2023",
    "0000-01-01",
    "Q1",
    "",
    None,
]
UNITS = [0, 0, 0, 1, 2, 2.5, 3.5, 7, 10, 10, 12, 15, 40, 900, -3, -0.25, None]
STOCKS = [
    0.0,
    0.0,
    -4.0,
    1.0,
    2.5,
    7.0,
    10.0,
    15.0,
    24.0,
    30.0,
    45.0,
    150.0,
    900.0,
    None,
]
PRICES = [0.0, 2.675, 10.0, 19.99, 0.125, 1234.565, -5.0, None]


def write_edge_case_tables(data_dir, seed: int) -> str:
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        **{layout.table: _generate_feed(rng, layout) for layout in FEEDS},
        demand_history=(history := _generate_history(rng)),
        history_updates=_generate_updates(rng, history),
        forecast_archive=_generate_archive(rng),
        planner_forecasts=_generate_forecasts(rng),
        stock_positions=_generate_positions(rng),
        order_minimums=[
            {"sku": sku, "moq": rng.choice([0, -1, 1, 6, 6, 25])} for sku in SKUS[2:]
        ],
        lead_times=[
            {"category": category, "lead_time_weeks": rng.choice([0, 2, 4, 8, 13, 26])}
            for category in CATEGORIES[1:-1]
        ],
    )


def _generate_feed(rng, layout):
    def pad_with_whitespace(cell):
        paddings = ["", "", "", " ", "\t", "\u00a0", "\u3000 ", "\n"]
        return (
            cell if cell is None else rng.choice(paddings) + cell + rng.choice(paddings)
        )

    def generate_date_string():
        date = month(rng.randrange(26), "2022-10-01") + dt.timedelta(
            rng.choice([0, 0, 0, 14])
        )
        day_first_dates = [f"{date:%d/%m/%Y}", f"{date.day}/{date.month}/{date.year}"]
        valid_date = rng.choice(day_first_dates) if layout.code == "EU" else str(date)
        return valid_date if rng.random() < 0.9 else rng.choice(BAD_DATES)

    numeric_columns = [
        "units_sold",
        "local_price",
        "local_revenue",
        "current_inventory",
        "discount_pct",
    ]
    rows = []
    for row_id in rng.sample(range(-5, 5000), 600):
        cells = {
            "sku": rng.choice([*SKUS, *SKUS[:1] * 8, "", None]),
            "product_name": rng.choice(NAMES),
            "category": rng.choice(CATEGORIES),
            "date": generate_date_string(),
        } | {name: rng.choice(NUMBER_CELLS) for name in numeric_columns}
        if cells["sku"] == "B":
            cells |= {"category": "TBC", "units_sold": "?", "current_inventory": None}
        received_date = month(rng.randrange(6), "2024-08-01") + dt.timedelta(
            rng.choice([0, -1, 9])
        )
        received_time = rng.choice(["00:00:00", "23:59:59.999999"])
        padded_cells = {name: pad_with_whitespace(cell) for name, cell in cells.items()}
        rows.append(
            make_feed_row(
                layout, row_id, f"{received_date} {received_time}", **padded_cells
            )
        )
    return rows


def _generate_report_values(rng, sku, region):
    return {
        "sku": sku,
        "region": region,
        "currency": REGIONS[region],
        "product_name": rng.choice(NAMES[:1] * 12 + NAMES),
        "category": rng.choice(CATEGORIES[:1] * 12 + CATEGORIES),
        "local_price": rng.choice(PRICES),
        "local_revenue": rng.choice(PRICES),
        "current_inventory": None if sku == "a" else rng.choice(STOCKS),
    }


def _generate_history(rng):
    rows = []
    for sku in [*SKUS, ""]:
        for region in rng.sample(list(REGIONS), 3):
            num_periods = rng.choice([1, 3, 5, 6, 7, 14, 30, 40])
            end_offset = rng.choice([0, 0, 0, -1, -7])
            end_date = month(end_offset, "2024-11-01")
            is_four_weekly = rng.random() < 0.3
            for lag in range(num_periods):
                date = (
                    end_date - dt.timedelta(28 * lag)
                    if is_four_weekly
                    else month(-lag, str(end_date))
                )
                units = {"B": None, "Ü": 5}.get(sku, rng.choice(UNITS))
                if rng.random() < 0.9:
                    rows.append(
                        make_history_row(
                            date, units, **_generate_report_values(rng, sku, region)
                        )
                    )
    return rng.sample(rows, len(rows))


def _generate_updates(rng, history):
    rows = []
    for update_id in range(300):
        history_row = rng.choice(history[:120])
        received_at = rng.choice(["2024-12-02", "2024-12-09", "2024-12-09 08:00"])
        date = rng.choice([history_row["date"]] * 5 + [month(0, "2024-12-01"), None])
        report_values = _generate_report_values(
            rng, rng.choice([history_row["sku"]] * 9 + [None]), history_row["region"]
        )
        row = update(update_id, received_at, date, rng.choice(UNITS), **report_values)
        rows += [row | history_row if rng.random() < 0.2 else row] * rng.choice(
            [1, 1, 2]
        )
    return rng.sample(rows, len(rows))


def _generate_archive(rng):
    rows = []
    for sku in [*SKUS, "never sold"]:
        for region in REGIONS:
            for run_date_str in rng.sample(
                ["2024-02-01", "2024-05-01", "2024-08-15", "2024-11-01"], 3
            ):
                units = [
                    rng.choice([0, 0, 1, 5, 7, 20])
                    for _ in range(rng.choice([1, 6, 6]))
                ]
                run_date = dt.date.fromisoformat(run_date_str)
                rows += forecast_rows(
                    sku, units, run_date_str, region=region, run_date=run_date
                )
    return rows


def _generate_forecasts(rng):
    rows = []
    for _ in range(110):
        units = [
            rng.choice([0, 0, 5, 10, 10, 15]) for _ in range(rng.choice([1, 6, 12]))
        ]
        attributes = {
            "product_name": rng.choice(NAMES),
            "category": rng.choice(CATEGORIES),
        }
        start_date = rng.choice(["2024-12-01", "2024-07-01"])
        region = rng.choice(list(REGIONS))
        rows += forecast_rows(
            rng.choice([*SKUS, ""]), units, start_date, region=region, **attributes
        )
    return rng.sample(rows, len(rows) * 9 // 10)


def _generate_positions(rng):
    return [
        position(
            position_id,
            rng.choice(STOCKS),
            rng.choice([0.0, -2.0, 0.35, 2.25, 5.0, 10.0, 10.0, 33.3, None]),
            rng.choice([-0.04, 0.25, 1.5, 2.95, 2.999, 3.0, 3.05, 4.1, 60.0, None]),
            sku=rng.choice([*SKUS, "", None]),
            region=rng.choice([*REGIONS, *REGIONS, None]),
            product_name=rng.choice(NAMES),
            category=rng.choice(CATEGORIES),
            price_usd=rng.choice(PRICES),
            risk_level=rng.choice(["Green", None]),
        )
        for position_id in rng.sample(range(2000), 400)
    ]
