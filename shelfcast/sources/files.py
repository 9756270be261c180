"""Read and write Parquet, CSV and JSON Lines. Strings round-trip unchanged and reads are strict."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, expr, to_json
from pyspark.sql.types import StructType

from shelfcast.schemas import TEXT, conform_to_schema, require_columns, build_schema

FILE_FORMATS = ("parquet", "csv", "json")

# Use RFC 4180 quoting, where only the quote character is special. By default Spark escapes with
# backslashes, which spreadsheets misread, and treats a NUL character before a quote as an escape.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}

_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    },
    "json": {"mode": "FAILFAST"},
}


def write_files(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write `rows` to a new folder. Sort order is preserved across files in file name order."""
    writer = rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.save(folder, partitionBy=list(partition_by) or None, **options)


def write_buckets(rows: DataFrame, folder: str, column: str, num_buckets: int) -> None:
    """Write `rows` to a new folder as Parquet, bucketed and sorted by `column`."""
    writer = (
        rows.repartition(num_buckets, column)
        .write.bucketBy(num_buckets, column)
        .sortBy(column)
    )
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=folder)


def read_buckets(
    spark: SparkSession,
    folder_glob: str,
    schema: StructType,
    column: str,
    num_buckets: int,
) -> DataFrame:
    """Read a glob of folders written by `write_buckets`. Grouping by `column` needs no shuffle."""
    location = folder_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{column}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def serialise_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialise array, map and struct columns to JSON strings so they can be written to CSV."""
    nested_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    return rows.withColumns({name: to_json(f"`{name}`") for name in nested_columns})


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType,
    **options,
) -> DataFrame:
    """Read files with an explicit schema, failing on a malformed record or CSV header mismatch.

    CSV cannot distinguish empty strings from nulls, so both are read as null.
    """
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(schema).load(paths, **options)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or folder of CSV files."""
    return spark.read.options(**_READ_OPTIONS["csv"]).csv(path).columns


def read_csv_columns(
    spark: SparkSession, path: str, schema: StructType, single_line: bool = False
) -> DataFrame:
    """Read the schema's columns from an external CSV, allowing extra or reordered columns.

    A file is splittable across tasks only with `single_line`, which assumes no multiline records.
    """
    header = read_csv_header(spark, path)
    require_columns(header, schema.names, path)
    declared_types = {field.name.lower(): field.dataType for field in schema}
    file_schema = build_schema(
        **{name: declared_types.get(name.lower(), TEXT) for name in header}
    )
    df = read_files(spark, path, "csv", file_schema, multiLine=not single_line)
    return conform_to_schema(df, schema, path)


def require_non_null(rows: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Return `rows` with a lazy assertion that fails the job if any of `columns` is null."""
    all_non_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    error_message = f"Malformed record in {source}: each needs {', '.join(columns)}"
    return rows.filter(assert_true(all_non_null, error_message).isNull())


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"shelfcast_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
