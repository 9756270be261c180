"""Tests for the command-line interface."""

import json
import re

import pytest

from shelfcast import cli
from tests.support import csv_lines


def test_every_job_has_a_command_with_help(capsys):
    jobs = cli.find_jobs()
    assert {
        "consolidate_sales",
        "run_planning_cycle",
        "stream_cover_alerts",
    } <= jobs.keys()
    assert "read_plan" not in jobs
    parser = cli.build_arg_parser(jobs)
    for name in jobs:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        options = set(re.findall(r"\[--([a-z-]+)", capsys.readouterr().out))
        assert "data-dir" in options
        job_options = {
            opt for opt in options if not re.match("data-dir|show|save-|jdbc-", opt)
        }
        assert {
            opt.replace("-", "_") for opt in job_options
        } <= cli.OPTION_HELP_TEXT.keys()


def test_policy_and_path_options_are_passed_to_job(spark, small_data, output, capsys):
    policy_args = ["--as-of", "2025-02-01", "--target-cover", "4"]
    cli.main(
        [
            "plan_replenishment",
            "--data-dir",
            small_data,
            "--output-dir",
            output,
            *policy_args,
        ]
    )
    assert "position_id" in capsys.readouterr().out
    cli.main(["outputs", "--output-dir", output])
    output_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    rows = csv_lines(output_paths["replenishment_plan_csv"])
    assert {row["target_cover_months"] for row in rows} == {"4.0"}
    assert (
        max(row["order_date"] for row in rows if row["urgency"] == "OVERDUE") > "2025"
    )


def test_save_to_writes_job_result(spark, small_data, output):
    options = ["--places", "3", "--save-to", output, "--save-as", "csv"]
    cli.main(["lowest_cover", "--data-dir", small_data, *options])
    assert [row["place"] for row in csv_lines(output)] == ["1", "2", "3"]


def test_array_columns_are_json_encoded_in_csv(spark, small_data, output):
    options = ["--save-to", output, "--save-as", "csv"]
    cli.main(["seasonal_profile_clusters", "--data-dir", small_data, *options])
    assert {len(json.loads(row["profile"])) for row in csv_lines(output)} == {12}


def test_invalid_setting_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["order_totals", "--target-cover", "-1"])
    assert "cannot be negative" in capsys.readouterr().err
