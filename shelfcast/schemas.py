"""Key columns, schemas and schema validation helpers for the planning tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast.settings import FeedLayout

TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()

SERIES_KEY = ("sku", "region")
REPORT_KEY = (*SERIES_KEY, "date")
LABEL_COLUMNS = ("product_name", "category")
MEASURE_COLUMNS = ("units_sold", "local_price", "local_revenue", "current_inventory")
REPORT_VALUE_COLUMNS = (*LABEL_COLUMNS, *MEASURE_COLUMNS, "currency")
MAPPED_COLUMNS = ("sku", *LABEL_COLUMNS, "date", *MEASURE_COLUMNS)
FORECAST_MEASURE_COLUMNS = ("forecast_units", "forecast_low", "forecast_high")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def build_feed_schema(layout: FeedLayout) -> StructType:
    """Build a feed schema: lineage columns, then a string column per lowercased source header."""
    raw_columns = {
        header.lower(): TEXT
        for header in (*layout.headers.values(), *layout.other_headers)
    }
    return build_schema(
        row_id=LONG, source_file=TEXT, received_at=TimestampNTZType(), **raw_columns
    )


WORKBOOKS_SCHEMA = build_schema(
    file_id=LONG, feed=TEXT, file_name=TEXT, content=BinaryType()
)

DEMAND_SCHEMA = build_schema(
    sku=TEXT,
    region=TEXT,
    date=DATE,
    product_name=TEXT,
    category=TEXT,
    units_sold=DOUBLE,
)

HISTORY_SCHEMA = StructType(
    DEMAND_SCHEMA.fields
    + build_schema(
        local_price=DOUBLE,
        local_revenue=DOUBLE,
        current_inventory=DOUBLE,
        currency=TEXT,
    ).fields
)

UPDATES_SCHEMA = StructType(
    build_schema(update_id=LONG, received_at=TimestampNTZType()).fields
    + HISTORY_SCHEMA.fields
)

FACT_SCHEMA = build_schema(
    region=TEXT,
    category=TEXT,
    sku=TEXT,
    product_name=TEXT,
    date=DATE,
    year=INT,
    month=INT,
    month_name=TEXT,
    units_sold=LONG,
    rolling_3m_avg=DOUBLE,
    yoy_growth_pct=DOUBLE,
    local_price=DOUBLE,
    currency=TEXT,
    fx_rate_to_usd=DOUBLE,
    price_usd=DOUBLE,
    local_revenue=DOUBLE,
    revenue_usd=DOUBLE,
    current_inventory=DOUBLE,
    inventory_coverage_months=DOUBLE,
    inventory_risk=TEXT,
)

FORECASTS_SCHEMA = build_schema(
    sku=TEXT,
    region=TEXT,
    product_name=TEXT,
    category=TEXT,
    date=DATE,
    forecast_units=LONG,
    forecast_low=LONG,
    forecast_high=LONG,
)

ARCHIVE_SCHEMA = build_schema(
    sku=TEXT,
    region=TEXT,
    run_date=DATE,
    date=DATE,
    forecast_units=LONG,
    forecast_low=LONG,
    forecast_high=LONG,
)

POSITIONS_SCHEMA = build_schema(
    position_id=LONG,
    sku=TEXT,
    region=TEXT,
    product_name=TEXT,
    category=TEXT,
    price_usd=DOUBLE,
    current_inventory=DOUBLE,
    forecast_monthly_avg=DOUBLE,
    coverage_months=DOUBLE,
    risk_level=TEXT,
)

LEAD_TIMES_SCHEMA = build_schema(category=TEXT, lead_time_weeks=INT)

ORDER_MINIMUMS_SCHEMA = build_schema(sku=TEXT, moq=INT)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` listing every required column missing from `source`.

    Matching is case-insensitive, as in Spark.
    """
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select, reorder and cast columns to match `schema`, raising if any are missing."""
    require_columns(df.columns, schema.names, source)
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )
