"""Load consolidation input from the regional feed tables or from XLSX workbooks."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cluster import checkpoint_dataframe
from shelfcast.operators.duplicates import first_reports, deduplicate_reports_by_product
from shelfcast.operators.feeds import Feeds, rejected_rows, union_sources
from shelfcast.settings import FEEDS
from shelfcast.sources import workbooks
from shelfcast.sources.filesystem import fingerprint
from shelfcast.sources.tables import read_feeds, tables_fingerprint


@dataclass(frozen=True)
class Intake:
    """The first report per product, region and date, plus rejected records keyed by table name."""

    reports: DataFrame
    set_aside: Mapping[str, DataFrame]


def from_feeds(feeds: Feeds) -> Intake:
    """Build an `Intake` from feeds, deduplicating reports by keeping the lowest `row_id`."""
    feeds_df = union_sources(feeds)
    return Intake(
        deduplicate_reports_by_product(feeds_df),
        {"quarantine": rejected_rows(feeds_df)},
    )


def from_workbooks(files_df: DataFrame) -> Intake:
    """Build an `Intake` from workbooks.

    Deduplication keeps the report from the earliest upload, then the lowest sheet row number.
    """
    parsed_df = checkpoint_dataframe(workbooks.parse_workbooks(files_df))
    rows_df = workbooks.extract_sheet_rows(parsed_df)
    rejected_tables = {
        "quarantine": rejected_rows(rows_df, workbooks.ORIGIN_COLUMNS),
        "unusable_workbooks": workbooks.get_rejected_files(parsed_df),
    }
    return Intake(first_reports(rows_df, workbooks.ORIGIN_COLUMNS), rejected_tables)


def read_intake(spark: SparkSession, data_dir: str, workbook_dir: str | None) -> Intake:
    """Read the workbooks under `workbook_dir` if given, otherwise the feeds in `data_dir`."""
    if workbook_dir:
        return from_workbooks(workbooks.read_workbook_folder(spark, workbook_dir))
    return from_feeds(read_feeds(spark, data_dir))


def intake_fingerprint(
    spark: SparkSession, data_dir: str, workbook_dir: str | None = None
) -> str:
    """Fingerprint the input files of `read_intake` for change detection."""
    if workbook_dir:
        return fingerprint(spark, workbook_dir)
    return tables_fingerprint(spark, data_dir, *(layout.table for layout in FEEDS))
