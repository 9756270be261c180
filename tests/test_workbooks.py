"""Test reading and consolidating XLSX workbooks."""

import os

import pytest

from shelfcast.plans import cleaning, consolidation_sql, cycle, workbooks
from shelfcast.schemas import MAPPED_COLUMNS
from shelfcast.settings import AU, COLOURED_RISK_LABELS, EU, FEEDS, RISK_LABELS
from shelfcast.sources import xlsx
from shelfcast.sources.store import Store
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    csv_lines,
    day,
    month,
    to_records,
    run_sql,
    read_table_rows,
    values,
    write_tables,
)
from tests.workbook_writer import RawCell, build_workbook

AU_HEADERS = list(AU.headers.values())
AU_ROW = ["A", "Tarp", "Tarps", "2023-01-01", 10, 2.5, 25, 7]


def make_upload_row(file_id, content, feed="AU"):
    return {
        "file_id": file_id,
        "feed": feed,
        "file_name": f"{file_id}.xlsx",
        "content": content,
    }


@pytest.fixture(scope="module")
def feeds_as_workbooks(tmp_path_factory):
    """Write the edge-case feeds, plus workbooks containing the same rows in the same order."""
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("workbooks"), seed=2)
    uploads = []
    for layout in FEEDS:
        rows = sorted(
            read_table_rows(data_dir, layout.table), key=lambda row: row["row_id"]
        )
        for n, offset in enumerate(range(0, len(rows), 150)):
            headers = sorted(layout.headers.values(), reverse=n % 2 == 0)
            cells = [
                [row[name.lower()] for name in headers]
                for row in rows[offset : offset + 150]
            ]
            uploads.append(
                make_upload_row(
                    len(uploads), build_workbook([headers, *cells], n < 2), layout.code
                )
            )
    return write_tables(data_dir, feed_workbooks=uploads[::-1])


def test_parses_all_cell_types():
    rich_text = "<r><t>Dry </t></r><r><rPr><b/></rPr><t>bag_x000D_</t></r><rPh><t>hint</t></rPh>"
    cells = [
        RawCell(f'<c r="{{at}}" t="inlineStr"><is>{rich_text}</is></c>'),
        RawCell('<c t="str"><f>A1</f><v>formula</v></c>'),
        RawCell('<c r="{at}" t="b"><v>1</v></c>'),
        RawCell('<c r="{at}" t="e"><v>#REF!</v></c>'),
        RawCell('<c r="{at}" s="3"/>'),
        "",
        *[None] * 21,
        1.5,
    ]
    formatting_only_row = [RawCell('<c r="{at}" s="3"/>')]
    assert list(
        xlsx.iter_first_sheet_rows(build_workbook([[], cells, formatting_only_row]))
    ) == [(2, {1: "Dry bag\r", 2: "formula", 3: "TRUE", 4: "#REF!", 6: "", 28: "1.5"})]


def test_only_numeric_cells_are_parsed_as_date_serials(spark, tmp_path):
    note_only_row = [None] * 8 + ["note"]
    rows = [
        [101, None, None, 44652, "1e1"],
        [],
        ["A", " ", None, "44652", "x"],
        note_only_row,
    ]
    data_dir = write_tables(
        tmp_path,
        feed_workbooks=[make_upload_row(1, build_workbook([AU_HEADERS, *rows]))],
    )
    columns = ("sheet_row", "sku", "product_name", "date", "units_sold", "currency")
    assert values(
        workbooks.read_workbooks(spark, data_dir), *columns, by=["sheet_row"]
    ) == [
        (2, "101", None, day("2022-04-01"), 10.0, "AUD"),
        (4, "A", "", None, None, "AUD"),
        (5, None, None, None, None, "AUD"),
    ]


def test_each_file_is_validated_independently(spark, tmp_path, output):
    valid_workbook = build_workbook([AU_HEADERS, AU_ROW])
    invalid_headers = ["sku_code", *AU_HEADERS[1:5], *AU_HEADERS[6:]]
    # The invalid files are synthetic test data.
    contents = [
        valid_workbook,
        build_workbook([AU_HEADERS]),
        build_workbook([invalid_headers, AU_ROW, AU_ROW]),
        build_workbook([[], AU_HEADERS]),
        valid_workbook[: len(valid_workbook) // 2],
        b"",
        b"not a workbook",
        build_workbook([AU_HEADERS, AU_ROW], leave_out=["xl/sharedStrings.xml"]),
        build_workbook([AU_HEADERS, AU_ROW, [RawCell("<c>")]]),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_workbooks=[make_upload_row(*file) for file in enumerate(contents)],
    )
    report_df = workbooks.workbook_intake_report(spark, data_dir)
    assert values(
        report_df, "status", "missing_columns", "data_rows", by=["file_id"]
    ) == [
        ("ok", "", 1),
        ("empty", "", 0),
        ("missing_columns", "RRP,SKU_Code", 2),
        ("missing_columns", ",".join(sorted(AU_HEADERS)), 1),
        *[("unreadable", None, None)] * 5,
    ]
    assert values(workbooks.read_workbooks(spark, data_dir, output), "file_id") == [0]
    quarantined_rows = to_records(Store(spark, output).read("unusable_workbooks"))
    assert sorted(row["file_id"] for row in quarantined_rows if row["reason"]) == list(
        range(2, 9)
    )


def test_workbook_rows_match_source_feeds(spark, feeds_as_workbooks):
    columns = ["region", *MAPPED_COLUMNS, "currency"]
    assert_same_rows(
        workbooks.read_workbooks(spark, feeds_as_workbooks).select(columns),
        cleaning.standardise_feeds(spark, feeds_as_workbooks).select(columns),
    )


def test_workbook_consolidation_matches_feed_consolidation(
    spark, feeds_as_workbooks, output
):
    export_df = workbooks.consolidate_workbooks(spark, feeds_as_workbooks, output)
    expected_fact = run_sql(feeds_as_workbooks, consolidation_sql.CONSOLIDATED_SALES)
    coloured_labels = dict(zip(RISK_LABELS, COLOURED_RISK_LABELS, strict=True))
    expected = [
        row | {"inventory_risk": coloured_labels.get(row["inventory_risk"], "Unknown")}
        for row in to_records(expected_fact.drop_columns("fx_rate_to_usd"))
    ]
    assert_same_rows(export_df, expected)

    store = Store(spark, output)
    csv_rows = csv_lines(store.folders("planner_export")[0])
    keys = [(row["region"], row["sku"], row["date"]) for row in csv_rows]
    assert keys == sorted(keys) and len(keys) == len(expected)
    assert len(store.read("sales_planning").columns) == 20
    assert not store.read("quarantine").isEmpty()
    is_unrounded = "avg_3m_demand != round(avg_3m_demand, 1)"
    assert not spark.table("monthly_summary").filter(is_unrounded).isEmpty()


def test_workbook_dir_is_read_in_upload_order(spark, tmp_path):
    files = {
        "late/Australia report.xlsx": (300, build_workbook([AU_HEADERS, AU_ROW])),
        "EU/august.XLSX": (100, build_workbook([list(EU.headers.values()), AU_ROW])),
        "late/useful.xlsx": (200, build_workbook([AU_HEADERS, AU_ROW])),
        "late/notes.txt": (50, b"ignored"),
    }
    for name, (mtime, content) in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    report_df = workbooks.workbook_intake_report(spark, "", workbook_dir=str(tmp_path))
    assert values(
        report_df, "file_id", "feed", "file_name", "status", by=["file_id"]
    ) == [
        (1, "EU", "august.XLSX", "ok"),
        (2, None, "useful.xlsx", "unknown_feed"),
        (3, "AU", "Australia report.xlsx", "ok"),
    ]


def test_planning_cycle_picks_up_new_uploads_from_workbook_dir(spark, tmp_path, output):
    data_dir = write_tables(tmp_path / "data", lead_times=[], order_minimums=[])
    workbook_dir = tmp_path / "inbox"
    workbook_dir.mkdir()

    def upload_and_run_cycle(file_name, months, stock):
        rows = [
            ["A", "Tarp", "Tarps", str(month(n)), 10, 2.5, 25, stock] for n in months
        ]
        (workbook_dir / file_name).write_bytes(build_workbook([AU_HEADERS, *rows]))
        plan_df = cycle.run_planning_cycle(
            spark, data_dir, output, workbook_dir=str(workbook_dir)
        )
        return values(plan_df, "region", "last_date", "coverage_months", by=["sku"])

    # The corrupt file is synthetic test data.
    (workbook_dir / "au_damaged.xlsx").write_bytes(b"PK")
    assert upload_and_run_cycle("au_first_half.xlsx", range(6), 70) == [
        ("Australia", month(5), 7.0)
    ]
    assert upload_and_run_cycle("au_july.xlsx", [6], 5) == [
        ("Australia", month(6), 0.5)
    ]
    quarantined_df = Store(spark, output).read("unusable_workbooks")
    assert values(quarantined_df, "file_name", by=["file_id"]) == ["au_damaged.xlsx"]


def test_intake_report_row_counts_match_sample_workbooks(spark, sample_data):
    valid_files_df = workbooks.workbook_intake_report(spark, sample_data).filter(
        "status = 'ok'"
    )
    counts_df = workbooks.read_workbooks(spark, sample_data).groupBy("file_id").count()
    assert (
        dict(counts_df.collect())
        == dict(valid_files_df.select("file_id", "data_rows").collect())
        != {}
    )


def test_consolidation_returns_empty_table_without_workbooks(spark, tmp_path):
    data_dir = write_tables(tmp_path, feed_workbooks=[])
    assert workbooks.consolidate_workbooks(spark, data_dir).isEmpty()


def test_sheet_with_invalid_row_numbers_is_rejected(spark, tmp_path):
    row_number_cases = [[1, 2, 3], [1, 2, 9_999_999_999], [1, 2, 2], [1, 0, 2]]
    contents = (
        build_workbook([AU_HEADERS, AU_ROW, AU_ROW], row_numbers=numbers)
        for numbers in row_number_cases
    )
    data_dir = write_tables(
        tmp_path,
        feed_workbooks=[
            make_upload_row(n, content) for n, content in enumerate(contents)
        ],
    )
    statuses = values(
        workbooks.workbook_intake_report(spark, data_dir), "status", by=["file_id"]
    )
    assert statuses == ["ok", "unreadable", "unreadable", "unreadable"]
    assert values(workbooks.read_workbooks(spark, data_dir), "file_id") == [0, 0]
