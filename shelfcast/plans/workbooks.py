"""Jobs that ingest dealer XLSX workbooks from the `feed_workbooks` table or a directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cluster import checkpoint_dataframe
from shelfcast.operators import reports
from shelfcast.operators.scaling import repartition_by_key
from shelfcast.plans.consolidation import write_fact_table
from shelfcast.settings import COLOURED_RISK_LABELS
from shelfcast.sources import intake, workbooks
from shelfcast.sources.catalog import commit_fact
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_table


def workbook_intake_report(
    spark: SparkSession, data_dir: str, workbook_dir: str | None = None
) -> DataFrame:
    """Validate each uploaded workbook and return a status that can be reported to its dealer.

    Returns one row per file. `status` is `ok`, `empty`, `missing_columns` (with the columns
    listed), `unreadable`, or `unknown_feed` if a file read from a directory has a name that
    matches no region.
    """
    parsed_df = workbooks.parse_workbooks(
        _files(spark, data_dir, workbook_dir), with_rows=False
    )
    return workbooks.get_validation_results(parsed_df).drop("reason")


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Parse the first sheet of each workbook into typed rows with the standard columns.

    Each row keeps its `file_id` and `sheet_row`, and duplicates are retained. Files that are
    corrupt or missing a header produce no rows and are recorded in `unusable_workbooks` with the
    rejection reason.
    """
    store = Store.for_job(spark, "read_workbooks", output_dir)
    parsed_df = checkpoint_dataframe(
        workbooks.parse_workbooks(_files(spark, data_dir, workbook_dir))
    )
    store.replace("unusable_workbooks", workbooks.get_rejected_files(parsed_df))
    store.commit()
    return workbooks.extract_sheet_rows(parsed_df).drop("raw_cells")


def consolidate_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Build the fact table from workbooks and write a CSV export with colour-coded risk labels.

    Cleans, writes and validates the data in the same way as `consolidate_sales`. Deduplication
    keeps the report from the earliest upload, then the lowest sheet row number. Registers an
    unrounded `monthly_summary` temp view and returns the `planner_export` rows, which omit the
    exchange rate.
    """
    store = Store.for_job(spark, "consolidate_workbooks", output_dir)
    uploads = intake.from_workbooks(_files(spark, data_dir, workbook_dir))
    write_fact_table(store, uploads, COLOURED_RISK_LABELS)
    fact_df = store.read(reports.FACT_TABLE)
    export_df = fact_df.drop("fx_rate_to_usd")
    store.replace("planner_export", reports.sort_master(export_df), "csv")
    commit_fact(store)
    fact_df.createOrReplaceTempView(reports.FACT_TABLE)
    reports.monthly_summary(fact_df, rounded=False).createOrReplaceTempView(
        "monthly_summary"
    )
    return export_df


def _files(spark: SparkSession, data_dir: str, workbook_dir: str | None) -> DataFrame:
    if workbook_dir:
        return workbooks.read_workbook_folder(spark, workbook_dir)
    # Repartition because one row group can hold thousands of files, too many for a task to parse.
    return repartition_by_key(read_table(spark, data_dir, "feed_workbooks"), "file_id")
