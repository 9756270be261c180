"""Command-line interface: `python -m shelfcast <job> --data-dir DIR [options]`.

Options are derived from each job's signature. Settings dataclasses expand to one option per field.
"""

import argparse
import dataclasses
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast import plans, streaming
from shelfcast.sources.database import Database
from shelfcast.sources.files import FILE_FORMATS, serialise_nested_columns, write_files
from shelfcast.sources.store import Store

Job = Callable[..., DataFrame]

OPTION_HELP_TEXT = {
    "output_dir": "where to store tables; without it, a new folder under spark.checkpoint.dir",
    "fact_dir": "the output folder of an earlier consolidation or cycle",
    "plan_dir": "the output folder of a cycle, whose plan is used in place of a new one",
    "workbook_dir": "a folder of XLSX reports",
    "positions_csv": "a CSV stock list to use in place of the table",
    "forecasts_csv": "a CSV forecast file to use in place of the table",
    "single_line_csv": "no CSV cell holds a line break, so large files can be split over tasks",
    "catalog_database": "a database in Spark's catalog for the fact table and its views",
    "file_format": f"one of {', '.join(FILE_FORMATS)}",
    "compression": "the codec of the forecast and actuals files, such as gzip, or none",
    "sql": "a Spark SQL query",
    "horizon": "months to forecast",
    "interval_width": "the share of outcomes that the interval should hold",
    "min_rows": "reports that a series needs for a forecast of its own",
    "flexibility": "how freely the trend may bend",
    "harmonics": "sine waves in the yearly season",
    "use_tuning": "apply the settings that tune_forecast_settings left in the output folder",
    "as_of": "the day on which the plan is made",
    "target_cover": "months of stock that an order restores",
    "safety_cover": "months of stock not to fall under",
    "cost_ratio": "purchase cost as a share of the list price",
    "default_lead_weeks": "the lead time of a category that has none",
    "default_moq": "the minimum order quantity of a product that has none",
    "first_month": "the first month of arrival to merge on its own",
    "budget_share": "the budget as a share of the full cost",
    "tolerance": "the relative difference up to which two figures agree",
    "limit": "the tracking signal beyond which a series is listed",
    "places": "rows in the ranking",
    "clusters": "groups to form",
    "files_per_batch": "the most files that a micro-batch takes from each table",
    "poll_interval": "keep running, and look for new files this often, such as '1 minute'",
}

_PARSERS = {dt.date: dt.date.fromisoformat, int: int, float: float}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    jobs = find_jobs()
    parser = build_arg_parser(jobs)
    options = parser.parse_args(argv)
    if options.command == "outputs":
        _print_outputs(
            Store(_create_spark_session("outputs"), options.output_dir),
            options.superseded,
        )
        return
    job = jobs[options.command]
    try:
        job_kwargs = _build_job_arguments(job, vars(options))
    except (ValueError, OSError) as error:
        parser.error(str(error))
    result_df = job(
        _create_spark_session(options.command), options.data_dir, **job_kwargs
    )
    if options.save_to:
        output_df = (
            serialise_nested_columns(result_df)
            if options.save_as == "csv"
            else result_df
        )
        write_files(output_df, options.save_to, options.save_as)
    elif options.show:
        result_df.show(options.show, truncate=40)


def find_jobs() -> dict[str, Job]:
    """Discover public functions in the job packages that require only `spark` and `data_dir`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                is_public_api = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_api and required == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_arg_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus the `outputs` subcommand."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a planning job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    outputs_parser = subparsers.add_parser(
        "outputs", help="Print where the tables of an output folder are."
    )
    outputs_parser.add_argument(
        "--output-dir", required=True, help="the folder that jobs stored into"
    )
    outputs_parser.add_argument(
        "--superseded", action="store_true", help="list outdated folders instead"
    )
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument(
            "--data-dir", default=".", help="the folder of input tables"
        )
        for parameter, default in _get_optional_parameters(job).items():
            _add_options(job_parser, parameter, default)
        result_group = job_parser.add_argument_group("what to do with the result")
        result_group.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        result_group.add_argument(
            "--save-to", metavar="DIR", help="write it to a new folder instead"
        )
        result_group.add_argument(
            "--save-as", choices=FILE_FORMATS, default="parquet", help="its format"
        )
    return parser


def _create_spark_session(command: str) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    return SparkSession.builder.appName(f"shelfcast {command}").getOrCreate()


def _get_optional_parameters(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _add_options(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    if name == "database":
        parser.add_argument(
            "--jdbc-url", help="default: a database inside this process"
        )
        parser.add_argument(
            "--jdbc-properties",
            metavar="FILE",
            help="lines of name=value, such as the password",
        )
        parser.add_argument(
            "--jdbc-connections",
            type=int,
            default=Database.connections,
            help="parallel inserts",
        )
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_options(parser, field, value)
    elif default is False:
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, action="store_true", help=OPTION_HELP_TEXT.get(name, "")
        )
    else:
        show_default = default is not None and "\n" not in str(default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_PARSERS.get(type(default), str),
            default=default,
            help=OPTION_HELP_TEXT.get(name, "")
            + (f" (default: {default})" if show_default else ""),
        )


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for name, default in _get_optional_parameters(job).items():
        if name == "database":
            kwargs[name] = (
                _build_database_config(options) if options["jdbc_url"] else None
            )
        elif dataclasses.is_dataclass(default):
            fields = {field: options[field] for field in dataclasses.asdict(default)}
            kwargs[name] = dataclasses.replace(default, **fields)
        else:
            kwargs[name] = options[name]
    return kwargs


def _build_database_config(options: dict[str, Any]) -> Database:
    properties_path = options["jdbc_properties"]
    lines = Path(properties_path).read_text().splitlines() if properties_path else []
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    return Database(options["jdbc_url"], properties, options["jdbc_connections"])


def _print_outputs(store: Store, show_superseded: bool) -> None:
    current_outputs = (
        f"{table}\t{folder}" for table in store for folder in store.folders(table)
    )
    for line in store.superseded_folders() if show_superseded else current_outputs:
        print(line)
