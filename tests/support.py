"""Helpers for building small tables and comparing results."""

import csv
import datetime as dt
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.schemas import build_feed_schema
from shelfcast.settings import FEEDS
from shelfcast.sources.tables import TABLE_SCHEMAS

SCHEMAS = TABLE_SCHEMAS | {layout.table: build_feed_schema(layout) for layout in FEEDS}

day = dt.date.fromisoformat


def month(offset: int, start: str = "2023-01-01") -> dt.date:
    """Return the first day of the month `offset` months after `start`."""
    year, month_index = divmod(day(start).year * 12 + day(start).month - 1 + offset, 12)
    return dt.date(year, month_index + 1, 1)


def make_history_row(date, units, **other):
    """Build a demand history row. Keyword arguments override the defaults."""
    defaults = {
        "sku": "A",
        "region": "USA",
        "product_name": "Tarp",
        "category": "Tarps",
        "local_price": 10.0,
        "local_revenue": 100.0,
        "current_inventory": 24.0,
        "currency": "USD",
    }
    return (
        defaults
        | {"date": date, "units_sold": None if units is None else float(units)}
        | other
    )


def series(units, start="2023-01-01", **other):
    """Build history rows for consecutive months, one per value in `units`."""
    return [
        make_history_row(month(n, start), value, **other)
        for n, value in enumerate(units)
    ]


def update(update_id, received, date, units, **other):
    """Build a history update: a history row with an update ID and a received timestamp."""
    metadata = {
        "update_id": update_id,
        "received_at": dt.datetime.fromisoformat(received),
    }
    return metadata | make_history_row(date, units, **other)


def make_feed_row(layout, row_id, received="2024-01-05", **overrides):
    """Build a raw feed row, mapping standard column names to the layout's headers."""
    defaults = {
        "sku": "A",
        "product_name": "Tarp",
        "category": "Tarps",
        "date": "1/1/2023" if layout.code == "EU" else "2023-01-01",
        "units_sold": "10",
        "local_price": "10",
        "local_revenue": "100",
        "current_inventory": "24",
    }
    metadata = {
        "row_id": row_id,
        "source_file": f"{layout.code}-{received[:7]}.xlsx",
        "received_at": dt.datetime.fromisoformat(received),
    }
    return metadata | {
        layout.headers.get(k, k).lower(): v for k, v in (defaults | overrides).items()
    }


def position(position_id, stock, monthly_avg, cover, **other):
    """Build a stock position row. By default, each position gets a unique SKU."""
    metrics = dict(
        current_inventory=stock, forecast_monthly_avg=monthly_avg, coverage_months=cover
    )
    defaults = {
        "sku": f"P{position_id}",
        "region": "USA",
        "category": "Tarps",
        "price_usd": 10.0,
    }
    return {"position_id": position_id} | defaults | metrics | other


def forecast_rows(sku, units, start="2024-12-01", **other):
    """Build forecast rows for consecutive months, with bounds at 0.5x and 2x the point forecast."""
    return [
        {"sku": sku, "region": "USA", "date": month(n, start), "forecast_units": value}
        | {"forecast_low": value // 2, "forecast_high": value * 2}
        | other
        for n, value in enumerate(units)
    ]


def make_arrow_table(table: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_df(spark, table: str, rows) -> DataFrame:
    """Create a DataFrame from dicts using an input table's schema. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder, **tables) -> str:
    """Append one Parquet part file to each named input table in `folder`."""
    for table, rows in tables.items():
        table_dir = Path(folder) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"part-{part_index:03d}.parquet"
        )
    return str(folder)


def rewrite_table(folder, table: str, rows) -> None:
    """Overwrite a table's first part file in place, keeping its file name."""
    pq.write_table(
        make_arrow_table(table, rows),
        Path(folder) / f"{table}.parquet" / "part-000.parquet",
    )


@contextmanager
def session_settings(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_current_folder(output_dir, table: str) -> Path:
    """Resolve a table's data directory via its `_CURRENT` pointer, as an external reader would."""
    return Path(output_dir, table, Path(output_dir, table, "_CURRENT").read_text())


def read_table_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables that exist in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def to_records(rows) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of dicts to a list of dicts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def values(rows, *columns, by=("date",)):
    """Return `columns` as tuples (scalars for a single column), sorted by the `by` columns."""
    sorted_rows = sorted(to_records(rows), key=lambda row: [row[name] for name in by])
    selected = [tuple(row[name] for name in columns) for row in sorted_rows]
    return [row[0] for row in selected] if len(columns) == 1 else selected


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two results match, tolerating only floating-point error from summation order."""
    actual = to_records(actual)
    expected = to_records(expected)
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row.keys() == expected_row.keys()
            diffs = {
                k: (v, expected_row[k])
                for k, v in actual_row.items()
                if not _values_match(v, expected_row[k])
            }
            assert not diffs, f"{diffs} in {actual_row}"


def csv_lines(folder) -> list[dict]:
    """Read a folder's CSV part files in file name order, without Spark, as a consumer would."""
    records = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def json_lines(folder) -> list[dict]:
    paths = sorted(Path(folder).glob("part-*.json"))
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def _row_sort_key(row: dict):
    row_values = [value for _, value in sorted(row.items())]
    non_float_key = [
        repr(value) for value in row_values if not isinstance(value, float)
    ]
    return non_float_key, [
        round(value, 6) for value in row_values if isinstance(value, float)
    ]
