"""Tests that CSV and JSON files round-trip arbitrary text and that malformed files are rejected."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfcast.schemas import FORECASTS_SCHEMA, MissingColumnsError
from shelfcast.sources.files import (
    read_csv_columns,
    read_files,
    require_non_null,
    write_files,
)
from tests.support import (
    assert_same_rows,
    csv_lines,
    forecast_rows,
    make_df,
    json_lines,
)

READ_ERRORS = (Py4JJavaError, PySparkException)
FORECASTS_CSV_HEADER = ",".join(FORECASTS_SCHEMA.names)

# Synthetic product names that exercise quoting and escaping edge cases.
SPECIAL_CHAR_NAMES = [
    *(
        "a,b",
        '"',
        '""',
        ' "a" ',
        "\\",
        '\\"',
        "end\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " x\t",
        " ",
    ),
    *("#1", "\ufeffx", "nul\x00", "a,nul\x00", "null", "青 😀", "x" * 5000, "", None),
]


@pytest.fixture
def forecasts():
    return [
        row
        for name in SPECIAL_CHAR_NAMES
        for row in forecast_rows(name, [5], product_name=name)
    ] * 2


def test_csv_round_trip_preserves_text_except_empty_strings(spark, output, forecasts):
    write_files(make_df(spark, "planner_forecasts", forecasts), output, "csv")
    expected = [
        row
        | {
            "sku": row["sku"] or None,
            "product_name": row["sku"] or None,
            "category": None,
        }
        for row in forecasts
    ]
    assert_same_rows(read_files(spark, output, "csv", FORECASTS_SCHEMA), expected)
    csv_rows = csv_lines(output)
    assert [row["product_name"] for row in csv_rows] == [
        name or "" for name in SPECIAL_CHAR_NAMES
    ] * 2
    assert csv_rows[0]["date"] == "2024-12-01"


def test_json_round_trip_preserves_text_and_null_fields(spark, output, forecasts):
    df = make_df(spark, "planner_forecasts", forecasts)
    write_files(df, output, "json")
    assert_same_rows(read_files(spark, output, "json", FORECASTS_SCHEMA), df)
    record = json_lines(output)[0]
    assert (list(record), record["category"], record["date"]) == (
        FORECASTS_SCHEMA.names,
        None,
        "2024-12-01",
    )


# Synthetic, deliberately corrupted files.
@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        (
            "csv",
            FORECASTS_CSV_HEADER.replace("sku,region", "region,sku")
            + "\nUSA,A,,,2024-12-01,1,1,1\n",
        ),
        ("csv", f"{FORECASTS_CSV_HEADER}\nA,USA,,,2024-12-01,many,1,1\n"),
        ("csv", f"{FORECASTS_CSV_HEADER}\nA,USA,,,2024-12-01,1\n"),
        ("csv", f'{FORECASTS_CSV_HEADER}\nA,USA,"11" pot",,2024-12-01,1,1,1\n'),
        ("csv", f"{FORECASTS_CSV_HEADER}\nA,USA,,,,1,1,1\n"),
        ("json", '{"sku": "A", "date": "2024-12-01", "forecast_units": "many"}\n'),
        ("json", '{"sku": "A", "date": "2024-12'),
        ("json", '{"sku": "A", "month": "2024-12-01"}\n'),
    ],
)
def test_read_fails_on_header_mismatch_or_malformed_record(
    spark, tmp_path, file_format, content
):
    path = tmp_path / f"forecasts.{file_format}"
    path.write_text(content)
    df = require_non_null(
        read_files(spark, str(path), file_format, FORECASTS_SCHEMA), ["date"], "file"
    )
    with pytest.raises(READ_ERRORS):
        df.collect()


def test_external_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "forecasts.csv"
    path.write_text("note,Region,sku\nhello,USA,007\n")
    assert read_csv_columns(spark, str(path), FORECASTS_SCHEMA[:2]).collect() == [
        ("007", "USA")
    ]
    with pytest.raises(MissingColumnsError, match="product_name, category"):
        read_csv_columns(spark, str(path), FORECASTS_SCHEMA[:4])


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(PySparkException, match="already exists"):
        write_files(spark.range(1), str(tmp_path), "csv")
