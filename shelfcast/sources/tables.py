"""Read input tables, each a Parquet file or folder named `<table>.parquet` in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.settings import FEEDS, FeedLayout
from shelfcast.sources.filesystem import fingerprint

TABLE_SCHEMAS = {
    "feed_workbooks": schemas.WORKBOOKS_SCHEMA,
    "demand_history": schemas.HISTORY_SCHEMA,
    "history_updates": schemas.UPDATES_SCHEMA,
    "forecast_archive": schemas.ARCHIVE_SCHEMA,
    "planner_forecasts": schemas.FORECASTS_SCHEMA,
    "stock_positions": schemas.POSITIONS_SCHEMA,
    "order_minimums": schemas.ORDER_MINIMUMS_SCHEMA,
    "lead_times": schemas.LEAD_TIMES_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def tables_fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Fingerprint the tables' files so a job can tell a resumed run from a run on new input."""
    return fingerprint(spark, *(table_path(data_dir, table) for table in tables))


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table and cast it to its schema, failing with the names of missing columns."""
    raw_df = spark.read.parquet(table_path(data_dir, table))
    return schemas.conform_to_schema(raw_df, schema or TABLE_SCHEMAS[table], table)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the demand history, which has one row per product, region and date."""
    return read_table(spark, data_dir, "demand_history")


def read_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the demand history columns needed for forecasting: keys, labels and units."""
    return read_table(spark, data_dir, "demand_history", schemas.DEMAND_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str, layout: FeedLayout) -> DataFrame:
    """Read one regional feed with its raw values. Columns are validated during standardisation."""
    return spark.read.parquet(table_path(data_dir, layout.table))


def read_feeds(
    spark: SparkSession, data_dir: str, layouts: Sequence[FeedLayout] = FEEDS
) -> dict[FeedLayout, DataFrame]:
    """Read the raw regional feeds, keyed by layout."""
    return {layout: read_feed(spark, data_dir, layout) for layout in layouts}
