"""The monthly planning cycle: consolidate, forecast, derive stock positions and plan orders."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, max_by, struct

from shelfcast.cluster import checkpoint_dataframe, side_by_side, small_tasks
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators import forecasting, replenishment
from shelfcast.operators.audit import checked, require_rule, require_unique
from shelfcast.operators.positions import (
    STOCK_REPORT_COLUMNS,
    attach_supplier_terms,
    build_forecast_paths,
    position_from_latest,
)
from shelfcast.operators.reports import FACT_TABLE, sign_off
from shelfcast.plans.consolidation import SIGN_OFF_TABLE, write_fact_table
from shelfcast.plans.forecasting import (
    fit_series,
    write_forecast_files,
    get_tuning_fingerprint,
)
from shelfcast.schemas import (
    FACT_SCHEMA,
    FORECASTS_SCHEMA,
    SERIES_KEY,
    conform_to_schema,
)
from shelfcast.settings import USD_RATES, ForecastSettings, Policy
from shelfcast.sources.catalog import commit_fact
from shelfcast.sources.intake import intake_fingerprint, read_intake
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_table, tables_fingerprint

logger = logging.getLogger(__name__)

STAGES = ("consolidate", "forecast", "position", "plan")

_FITS_TABLE = "cycle_fits"
_PUBLISHED_UNITS_COLUMNS = {
    "forecasts_csv": "forecast_units",
    "forecasts_json": "forecast_units",
    "actuals_csv": "actual_units",
    "actuals_json": "actual_units",
    "plan_csv": "order_qty",
}
_RESULT_COLUMNS = (
    *SERIES_KEY,
    "category",
    "last_date",
    "price_usd",
    "current_inventory",
    "lead_time_weeks",
    "moq",
    "forecast_units",
    "forecast_monthly_avg",
    "coverage_months",
    "order_needed",
    "urgency",
    "order_date",
    "arrival_date",
    "order_qty",
    "order_value_usd",
)


def run_planning_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    policy: Policy = Policy(),
    workbook_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from raw sales reports to an order decision per SKU and region.

    Reads the feed tables, or the XLSX files under `workbook_dir`, and writes `sales_planning`,
    `forecasts`, `positions`, `plan` and the buyers' `plan_csv`, sorted most urgent first. Series
    that a stage cannot process are written to `dropped_at_<stage>` with the reason.

    Each stage is committed with the fingerprints of its own and all upstream inputs. A rerun with
    the same `output_dir` skips stages whose fingerprints are unchanged: an interrupted run resumes,
    a policy change reruns only the plan stage, and new feed rows trigger a full recompute.
    """
    store = Store.for_job(spark, "run_planning_cycle", output_dir)
    reports_fingerprint = intake_fingerprint(spark, data_dir, workbook_dir)
    terms_fingerprint = tables_fingerprint(
        spark, data_dir, "lead_times", "order_minimums"
    )
    tuning_fingerprint = get_tuning_fingerprint(store, settings)
    stage_specs = [
        (
            [reports_fingerprint, repr(USD_RATES)],
            lambda: _run_consolidate_stage(store, data_dir, workbook_dir),
        ),
        (
            [*tuning_fingerprint, repr(settings)],
            lambda: _run_forecast_stage(store, settings),
        ),
        ([], lambda: _position(store)),
        (
            [terms_fingerprint, repr(policy)],
            lambda: _run_plan_stage(store, data_dir, policy),
        ),
    ]
    if FACT_TABLE in store and store.folders(FACT_TABLE) != store.marks.get(
        "cycle_fact"
    ):
        logger.info("Another job has written %s, so it is built again", FACT_TABLE)
        store.marks.pop("consolidate", None)
    fingerprints: list[str] = []
    for stage, (stage_fingerprints, run_stage) in zip(STAGES, stage_specs, strict=True):
        fingerprints = fingerprints + stage_fingerprints
        if store.marks.get(stage) == fingerprints:
            logger.info("Stage %s is already finished", stage)
            continue
        logger.info("Running stage %s", stage)
        run_stage()
        invalidated_stages = dict.fromkeys(STAGES[STAGES.index(stage) + 1 :])
        commit_fact(
            store,
            **{stage: fingerprints},
            **invalidated_stages,
            cycle_fact=store.folders(FACT_TABLE),
        )
    return store.read("plan").select(*_RESULT_COLUMNS)


def publish_cycle_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    policy: Policy = Policy(),
    workbook_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Run the planning cycle and publish all its outputs without refitting any series.

    In addition to `plan_csv`, writes forecasts and actuals as CSV and JSON, the buyers' numbered
    `planner_list`, `plan_totals` and the fact table's `sign_off` report. Returns a manifest, also
    written to `delivery_note`, with the row, SKU and unit counts read back from each file, and the
    positions, units and cost for each urgency level and for all required orders.

    Uncompressed forecasts and actuals are many times larger than the fact table, so they are
    compressed unless `compression` is `none`. Files intended for buyers are never compressed.
    """
    output_root = Store.for_job(spark, "publish_cycle_results", output_dir).root
    run_planning_cycle(spark, data_dir, output_root, settings, policy, workbook_dir)
    store = Store(spark, output_root)
    plan = store.read("plan").select(*replenishment.PLAN_COLUMNS)
    side_by_side(
        spark,
        lambda: write_forecast_files(
            store, store.read(_FITS_TABLE), settings, compression
        ),
        lambda: store.replace(
            "planner_list", replenishment.planner_list(plan, SERIES_KEY), "csv"
        ),
        lambda: store.replace("plan_totals", replenishment.plan_totals(plan), "json"),
        lambda: store.replace(SIGN_OFF_TABLE, sign_off(store.read(FACT_TABLE)), "json"),
    )
    file_stats = (
        store.read(table).agg(
            lit(table).alias("item"),
            count("*").alias("file_rows"),
            count_distinct("sku").alias("file_skus"),
            lit(None).cast("long").alias("positions"),
            sum_or_zero(units_column).alias("total_units"),
        )
        for table, units_column in _PUBLISHED_UNITS_COLUMNS.items()
    )
    manifest = reduce(DataFrame.unionByName, file_stats)
    manifest = manifest.unionByName(store.read("plan_totals"), allowMissingColumns=True)
    store.replace("delivery_note", manifest, "json")
    store.commit()
    return store.read("delivery_note")


def cycle_dropped_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
    policy: Policy = Policy(),
    workbook_dir: str | None = None,
) -> DataFrame:
    """Return the series dropped during the planning cycle, with the stage and reason.

    Any incomplete or stale stages in `output_dir` are run first.
    """
    output_root = Store.for_job(spark, "cycle_dropped_series", output_dir).root
    run_planning_cycle(spark, data_dir, output_root, settings, policy, workbook_dir)
    store = Store(spark, output_root)
    dropped_by_stage = (
        store.read(f"dropped_at_{stage}").select(
            *SERIES_KEY, lit(stage).alias("stage"), "reason"
        )
        for stage in STAGES
    )
    return reduce(DataFrame.unionByName, dropped_by_stage)


def _run_consolidate_stage(
    store: Store, data_dir: str, workbook_dir: str | None
) -> None:
    write_fact_table(store, read_intake(store.spark, data_dir, workbook_dir))


def _run_forecast_stage(store: Store, settings: ForecastSettings) -> None:
    """Fit each series and write its forecasts.

    Also collects each series' latest report, so later stages need not scan the fact table again.
    """
    fact = conform_to_schema(store.read(FACT_TABLE), FACT_SCHEMA, FACT_TABLE)
    history = checked(fact, "sku != '' AND date IS NOT NULL", FACT_TABLE)
    latest_report = max_by(struct(*STOCK_REPORT_COLUMNS), "date").alias("latest")
    with small_tasks(store.spark, "2m"):
        store.replace(_FITS_TABLE, fit_series(history, store, settings, latest_report))
    fits = store.read(_FITS_TABLE)
    forecasts = forecasting.finalise_forecast(fits)
    failed_fits = fits.filter("status != 'ok'")
    quarantined_series = (
        store.read("quarantine").filter("sku != ''").select(*SERIES_KEY).distinct()
    )
    dropped = quarantined_series.join(fits, list(SERIES_KEY), "left_anti").selectExpr(
        "*", "'no valid date' reason"
    )
    side_by_side(
        store.spark,
        lambda: _write_stage_output(
            store, "forecast", "forecasts", forecasts, failed_fits
        ),
        lambda: store.replace("dropped_at_consolidate", dropped),
    )


def _position(store: Store) -> None:
    forecasts = conform_to_schema(
        store.read("forecasts"), FORECASTS_SCHEMA, "forecasts"
    )
    valid_interval_rule = (
        "forecast_low >= 0 AND forecast_units BETWEEN forecast_low AND forecast_high"
    )
    require_rule(forecasts, valid_interval_rule, "forecasts")
    demand = build_forecast_paths(forecasts.repartition(*SERIES_KEY)).selectExpr(
        "*",
        "path.forecast_units",
        "element_at(path, -1).to_date.forecast_units / size(path) AS forecast_monthly_avg",
    )
    latest_reports = store.read(_FITS_TABLE).select(
        *SERIES_KEY, "last_date", "latest.*"
    )
    positions = checkpoint_dataframe(position_from_latest(latest_reports, demand))
    has_stock_count = isnotnull("current_inventory")
    dropped = positions.filter(~has_stock_count).withColumn(
        "reason", lit("no stock was ever reported")
    )
    _write_stage_output(
        store, "position", "positions", positions.filter(has_stock_count), dropped
    )


def _run_plan_stage(store: Store, data_dir: str, policy: Policy) -> None:
    positions = store.read("positions")
    lead_times = read_table(store.spark, data_dir, "lead_times")
    order_minimums = read_table(store.spark, data_dir, "order_minimums")
    side_by_side(
        store.spark,
        lambda: require_unique(positions, SERIES_KEY, "positions"),
        lambda: require_unique(lead_times, ["category"], "lead_times"),
        lambda: require_unique(order_minimums, ["sku"], "order_minimums"),
    )
    positions_with_terms = attach_supplier_terms(
        positions, lead_times, order_minimums, policy
    )
    assessed = checkpoint_dataframe(
        replenishment.assess_positions_with_paths(positions_with_terms, policy)
    )
    order_decisions = replenishment.decide_orders(assessed, policy)
    plan = order_decisions.select(
        *dict.fromkeys(replenishment.PLAN_COLUMNS + _RESULT_COLUMNS)
    )
    unplanned = replenishment.unplanned_positions(assessed)
    prioritised_plan = replenishment.prioritise_plan(
        plan.select(*replenishment.PLAN_COLUMNS), SERIES_KEY
    )
    side_by_side(
        store.spark,
        lambda: _write_stage_output(store, "plan", "plan", plan, unplanned),
        lambda: store.replace("plan_csv", prioritised_plan, "csv"),
    )


def _write_stage_output(
    store: Store, stage: str, table: str, rows: DataFrame, dropped: DataFrame
) -> None:
    drop_reasons = dropped.select(*SERIES_KEY, "reason")
    store.replace_all(
        {table: (rows, "parquet"), f"dropped_at_{stage}": (drop_reasons, "parquet")}
    )
