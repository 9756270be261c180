"""Streams end in the same tables whatever the batch boundaries, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.plans.shared_sql import DEDUPLICATED_REPORTS_CTE
from shelfcast.settings import US
from shelfcast.sources.store import Store
from shelfcast.streaming import feeds, feeds_sql, monitors, monitors_sql
from shelfcast.streaming.runner import Pace
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    day,
    make_feed_row,
    forecast_rows,
    month,
    make_history_row,
    run_sql,
    read_table_rows,
    values,
    write_tables,
)

FEED_TABLES = ["feed_au", "feed_eu", "feed_us"]
STREAMS = {
    feeds.stream_feed_ingest: (FEED_TABLES, feeds_sql.INGESTED_REPORTS),
    feeds.stream_delivery_quality: (FEED_TABLES, feeds_sql.DELIVERY_QUALITY),
    monitors.stream_update_totals: (["history_updates"], monitors_sql.UPDATE_TOTALS),
    monitors.stream_cover_alerts: (["demand_history"], monitors_sql.COVER_ALERTS),
    monitors.stream_forecast_exceptions: (
        ["demand_history"],
        monitors_sql.FORECAST_EXCEPTIONS,
    ),
}


def wait_until(condition, seconds=120):
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_batches_stops_and_replays_do_not_matter(
    spark, tmp_path, output, monkeypatch, job
):
    tables, sql = STREAMS[job]
    whole = write_edge_case_tables(tmp_path / "whole", seed=10)
    inbox = write_tables(
        tmp_path / "inbox", forecast_archive=read_table_rows(whole, "forecast_archive")
    )
    commit = Store.commit

    def deliver(part):
        write_tables(
            inbox, **{table: read_table_rows(whole, table)[part::3] for table in tables}
        )

    def run():
        return job(spark, inbox, output, Pace(files_per_batch=1))

    def run_until_stopped(after_commit):
        def stop(store, **marks):
            if after_commit:
                commit(store, **marks)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Store, "commit", stop)
            run()

    deliver(0)
    run()
    deliver(1)
    deliver(2)
    run_until_stopped(after_commit=False)
    run_until_stopped(after_commit=True)
    assert_same_rows(run(), run_sql(whole, sql))

    store = Store(spark, output)
    assert store.marks[job.__name__] == {"last_batch": 2}
    if job is feeds.stream_feed_ingest:
        rejected = f"WITH {DEDUPLICATED_REPORTS_CTE} SELECT region, row_id FROM standard WHERE rejected"
        quarantined = store.read("quarantine").select("region", "row_id")
        assert_same_rows(quarantined, run_sql(whole, rejected))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_every_batch_is_read_once(spark, tmp_path, monkeypatch, job):
    table = STREAMS[job][0][0]
    queries = []
    start = DataStreamWriter.start
    whole = write_edge_case_tables(tmp_path / "whole", seed=10)
    inbox = write_tables(
        tmp_path / "inbox", **dict.fromkeys(SCHEMAS.keys() - {table}, [])
    )
    for first in (0, 100):
        write_tables(
            inbox, **{table: read_table_rows(whole, table)[first : first + 100]}
        )

    def start_and_note(writer, **options):
        queries.append(start(writer, **options))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_note)
    job(spark, inbox, pace=Pace(files_per_batch=1))
    assert [progress["numInputRows"] for progress in queries[0].recentProgress] == [
        100,
        100,
    ]


def test_a_batch_is_cached_before_its_two_writes_start(spark, tmp_path, monkeypatch):
    inbox = write_tables(
        tmp_path / "inbox", feed_au=[], feed_eu=[], feed_us=[make_feed_row(US, 1)]
    )
    write_both, newly_cached = feeds.side_by_side, []

    def cached_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def note_and_write(*arguments):
        newly_cached.append(len(cached_ids() - before))
        write_both(*arguments)

    before = cached_ids()
    monkeypatch.setattr(feeds, "side_by_side", note_and_write)
    assert feeds.stream_feed_ingest(spark, inbox).count() == 1
    assert newly_cached == [1]


def test_keyless_repeated_and_no_rows_are_ingested(spark, tmp_path, output):
    # The broken cells are made up for the test.
    first = [make_feed_row(US, 1, sku=None), make_feed_row(US, 5)] * 2
    second = [
        make_feed_row(US, 2, sku="", date="soon"),
        make_feed_row(US, 3, product_name=None),
    ]
    for batch in (first, second, []):
        inbox = write_tables(tmp_path / "inbox", feed_au=[], feed_eu=[], feed_us=batch)
        reports = feeds.stream_feed_ingest(spark, inbox, output)
    assert values(reports, "row_id", "product_name") == [(3, None)]
    quarantined = values(
        Store(spark, output).read("quarantine"), "row_id", "reason", by=["row_id"]
    )
    assert quarantined == [
        (1, "no sku"),
        (1, "no sku"),
        (2, "no sku and no valid date"),
    ]


def test_an_alert_opens_and_clears_as_reports_arrive(spark, tmp_path, output):
    def alerts_after(*reports):
        inbox = write_tables(tmp_path / "inbox", demand_history=reports)
        return values(
            monitors.stream_cover_alerts(spark, inbox, output),
            "date",
            "coverage_months",
        )

    assert alerts_after(make_history_row(month(5), 20)) == [(month(5), 1.2)]
    assert (
        alerts_after(make_history_row(month(3), 0), make_history_row(month(4), 1)) == []
    )
    assert alerts_after(make_history_row(month(2), 9000)) == []
    assert alerts_after(make_history_row(month(6), 69)) == [(month(6), 0.8)]
    assert alerts_after(make_history_row(month(7), 69, current_inventory=None)) == []


def test_a_further_report_withdraws_or_raises_an_exception(spark, tmp_path, output):
    archive = forecast_rows("A", [10], "2023-01-01", run_date=day("2023-01-01"))
    inbox = write_tables(tmp_path / "inbox", forecast_archive=archive)

    def exceptions_after(date, units):
        write_tables(inbox, demand_history=[make_history_row(day(date), units)])
        found = monitors.stream_forecast_exceptions(spark, inbox, output)
        return values(found, "actual_units", "direction", by=["month"])

    assert exceptions_after("2023-01-02", 4) == [(4, "below")]
    assert exceptions_after("2023-01-30", 16) == []
    assert exceptions_after("2023-01-16", 1) == [(21, "above")]


def test_a_polling_stream_takes_new_files_until_it_is_stopped(spark, tmp_path, output):
    inbox = tmp_path / "demand_history.parquet"
    inbox.mkdir()
    sent = write_tables(
        tmp_path / "outbox", demand_history=[make_history_row(month(5), 20)]
    )
    pace = Pace(poll_interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            monitors.stream_cover_alerts, spark, str(tmp_path), output, pace
        )
        wait_until(lambda: spark.streams.active or job.done())
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                (file,) = Path(sent).glob("*/part-*")
                file.rename(inbox / file.name)
                wait_until(lambda: "cover_alerts" in Store(spark, output))
                query.processAllAvailable()
                assert query.isActive
            finally:
                query.stop()
    assert values(job.result(), "date", "coverage_months") == [(month(5), 1.2)]


def test_a_stream_may_start_before_any_file_arrives(spark, tmp_path):
    (tmp_path / "history_updates.parquet").mkdir()
    assert monitors.stream_update_totals(spark, str(tmp_path)).collect() == []
