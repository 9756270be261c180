"""Read the order planner's stock positions and forecasts from input tables or user-supplied CSVs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc
from pyspark.sql.types import StructType

from shelfcast.operators.scaling import add_global_row_number
from shelfcast.schemas import FORECASTS_SCHEMA, POSITIONS_SCHEMA, SERIES_KEY
from shelfcast.sources.files import read_csv_header, read_csv_columns, require_non_null
from shelfcast.sources.tables import read_table

_FORECAST_CSV_COLUMNS = ("date", "forecast_units")


def read_positions(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read stock positions. If a CSV lacks `position_id`, assign it by sorting on all columns."""
    if csv_path is None:
        return read_table(spark, data_dir, "stock_positions")
    if "position_id" in map(str.lower, read_csv_header(spark, csv_path)):
        df = read_csv_columns(spark, csv_path, POSITIONS_SCHEMA, single_line)
        return require_non_null(df, ["position_id"], csv_path)
    df = read_csv_columns(spark, csv_path, POSITIONS_SCHEMA[1:], single_line)
    return add_global_row_number(df, [asc(name) for name in df.columns], "position_id")


def read_forecasts(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read forecasts. A CSV only needs the series key, date and point forecast columns."""
    if csv_path is None:
        return read_table(spark, data_dir, "planner_forecasts")
    schema = StructType(
        [FORECASTS_SCHEMA[name] for name in (*SERIES_KEY, *_FORECAST_CSV_COLUMNS)]
    )
    return require_non_null(
        read_csv_columns(spark, csv_path, schema, single_line),
        _FORECAST_CSV_COLUMNS,
        csv_path,
    )
