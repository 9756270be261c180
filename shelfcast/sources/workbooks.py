"""Read dealers' XLSX workbooks as a Spark source.

The Python task that parses a file only extracts its cells as strings. Trimming and type conversion
run in Spark, using the same rules as the feeds.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    lit,
    map_from_arrays,
    split_part,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.cluster import broadcast_if_small
from shelfcast.functions.dates import date_from_serial
from shelfcast.functions.numbers import to_number
from shelfcast.operators.feeds import parse_cells
from shelfcast.operators.scaling import add_global_row_number
from shelfcast.schemas import (
    BOOLEAN,
    INT,
    LONG,
    MAPPED_COLUMNS,
    TEXT,
    WORKBOOKS_SCHEMA,
    build_schema,
)
from shelfcast.settings import FEEDS, FeedLayout
from shelfcast.sources import xlsx

# Pickle the XLSX parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

ORIGIN_COLUMNS = ("file_id", "sheet_row")

_PARSED_SCHEMA = build_schema(
    file_id=LONG,
    feed=TEXT,
    verdict=build_schema(
        file_name=TEXT, status=TEXT, missing_columns=TEXT, data_rows=LONG, reason=TEXT
    ),
    row=build_schema(
        sheet_row=INT, date_is_serial=BOOLEAN, **dict.fromkeys(MAPPED_COLUMNS, TEXT)
    ),
)
_ROWS_PER_BATCH = 10_000


def read_workbook_folder(
    spark: SparkSession, folder: str, layouts: Sequence[FeedLayout] = FEEDS
) -> DataFrame:
    """Read a folder's `.xlsx` files into `WORKBOOKS_SCHEMA`, assigning `file_id` in upload order.

    Each file is assigned to the feed whose code or region prefixes the file name, falling back to
    the parent folder name: `eu_march.xlsx`, `Australia report.xlsx` or `US/march.xlsx`.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.[xX][lL][sS][xX]"
    )
    upload_order = [asc("modificationTime"), asc("path")]
    file_ids_df = add_global_row_number(
        files_df.select("path", "modificationTime"), upload_order, "file_id"
    )
    file_name, parent_name = (
        split_part("path", lit("/"), lit(-depth)) for depth in (1, 2)
    )
    feed_matches = [
        when(
            part.rlike(rf"(?i)^(\Q{layout.code}\E|\Q{layout.region}\E)(?!\p{{L}})"),
            layout.code,
        )
        for part in (file_name, parent_name)
        for layout in layouts
    ]
    return files_df.join(broadcast_if_small(file_ids_df), "path").select(
        "file_id",
        coalesce(*feed_matches).alias("feed"),
        file_name.alias("file_name"),
        "content",
    )


def parse_workbooks(
    workbooks_df: DataFrame,
    layouts: Sequence[FeedLayout] = FEEDS,
    with_rows: bool = True,
) -> DataFrame:
    """Parse and validate each workbook in a single pass.

    Emit a `verdict` record (the validation result) per file and, if `with_rows` is set, a `row`
    record per data row of each valid file.
    """
    headers_by_feed = {
        layout.code: [layout.headers[name] for name in MAPPED_COLUMNS]
        for layout in layouts
    }
    date_index = MAPPED_COLUMNS.index("date")
    record_type = pa.struct(to_arrow_schema(_PARSED_SCHEMA))

    def parse_file(feed: str, content: bytes) -> tuple[tuple, list[tuple]]:
        if feed not in headers_by_feed:
            return ("unknown_feed", None, None, "belongs to no known feed"), []
        try:
            sheet = dict(xlsx.iter_first_sheet_rows(content))
        except MemoryError:
            raise
        except Exception as error:
            return (
                "unreadable",
                None,
                None,
                f"not a complete XLSX workbook: {error!r}",
            ), []
        column_by_header = {
            header: column for column, header in reversed(sheet.pop(1, {}).items())
        }
        if missing := ",".join(
            sorted(set(headers_by_feed[feed]) - set(column_by_header))
        ):
            return (
                "missing_columns",
                missing,
                len(sheet),
                f"lacks the columns {missing}",
            ), []
        rows = []
        for row_number, cells in sheet.items() if with_rows else ():
            values = [
                cells.get(column_by_header[header]) for header in headers_by_feed[feed]
            ]
            rows.append(
                (row_number, isinstance(values[date_index], xlsx.NumericCell), *values)
            )
        return ("ok" if sheet else "empty", "", len(sheet), None), rows

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            for file_record in zip(*batch.columns):
                file_id, feed, file_name, content = (
                    value.as_py() for value in file_record
                )
                validation_result, rows = parse_file(feed, content)
                records.append((file_id, feed, (file_name, *validation_result), None))
                records.extend((file_id, feed, None, row) for row in rows)
                if len(records) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, record_type)
                    )
                    records = []
        yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))

    return workbooks_df.select(WORKBOOKS_SCHEMA.names).mapInArrow(
        parse_batches, _PARSED_SCHEMA
    )


def get_validation_results(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its validation status and, if rejected, the `reason`."""
    return parsed_df.where("verdict IS NOT NULL").select("file_id", "feed", "verdict.*")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the validation results of files that cannot be loaded."""
    return get_validation_results(parsed_df).where("reason IS NOT NULL")


def extract_sheet_rows(
    parsed_df: DataFrame, layouts: Sequence[FeedLayout] = FEEDS
) -> DataFrame:
    """Return rows of valid files in the standard schema, with lineage columns and `raw_cells`."""
    rows_df = parsed_df.where("row IS NOT NULL")
    layout_expr = lit(None)
    for layout in layouts:
        constants = struct(
            lit(layout.region).alias("region"), lit(layout.currency).alias("currency")
        )
        layout_expr = when(col("feed") == layout.code, constants).otherwise(layout_expr)
    cells_df = rows_df.select("file_id", "row.*", layout_expr.alias("layout")).select(
        *ORIGIN_COLUMNS,
        "layout.region",
        *MAPPED_COLUMNS,
        "layout.currency",
        map_from_arrays(lit(list(MAPPED_COLUMNS)), array(*MAPPED_COLUMNS)).alias(
            "raw_cells"
        ),
        when(col("date_is_serial"), to_number(col("date"))).alias("serial"),
    )
    date = coalesce(date_from_serial(col("serial")), "date")
    return parse_cells(cells_df, layouts).withColumn("date", date).drop("serial")
