"""Test that job output is published atomically."""

import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnotnull

from shelfcast import cluster
from shelfcast.schemas import REPORT_KEY
from shelfcast.sources.store import Store
from tests.support import (
    csv_lines,
    get_current_folder,
    make_df,
    series,
    session_settings,
    values,
)


@pytest.fixture
def rows(spark):
    def make_key_value_df(*pairs):
        table = pa.table(list(zip(*pairs)), names=["key", "value"])
        return spark.createDataFrame(table, "key string, value int").coalesce(1)

    return make_key_value_df


def content(store, table_name="t"):
    return sorted(map(tuple, store.read(table_name).collect()), key=repr)


def test_commit_publishes_tables_atomically(spark, output, rows):
    store = Store(spark, output)
    store.replace_all({"t": (rows(("a", 1)), "parquet"), "u": (rows(("b", 2)), "csv")})
    assert content(store) == [("a", 1)]
    assert list(Store(spark, output)) == []
    store.commit(stage="done")
    reader = Store(spark, output)
    assert (list(reader), reader.marks) == (["t", "u"], {"stage": "done"})
    assert content(reader, "u") == [("b", 2)]


def test_failed_write_preserves_existing_table(spark, output, rows):
    store = Store(spark, output)
    store.replace("t", rows(("a", 1)))
    store.commit()
    with pytest.raises(PySparkException):
        store.replace("t", rows(("b", 0)).withColumn("value", 1 / col("value")))
    assert content(Store(spark, output)) == [("a", 1)]


def test_replace_supersedes_old_rows_without_breaking_existing_readers(
    spark, output, rows
):
    store = Store(spark, output)
    store.replace("t", rows(("a", 1), ("b", 2)), partition_by=["key"])
    store.commit()
    old_df, (old_folder,) = store.read("t"), store.folders("t")
    store.replace("t", rows(("b", 3)), partition_by=["key"])
    assert Store(spark, output).superseded_folders() == []
    store.commit()
    assert content(Store(spark, output)) == [("b", 3)]
    assert old_df.count() == 2
    assert store.superseded_folders() == [old_folder]


def test_upsert_replaces_all_rows_for_matching_keys_without_rewriting_base(
    spark, output, rows
):
    store = Store(spark, output)
    store.upsert("t", rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)), ["key"])
    (base_folder,) = store.folders("t")
    store.upsert("t", rows(("a", 3), ("d", 1), (None, 2)), ["key"])
    store.upsert(
        "t", rows(("b", None), ("d", 5), ("d", 6)), ["key"], keep=col("value") > 0
    )
    assert content(store) == [("a", 3), ("c", 1), ("d", 5), ("d", 6), (None, 2)]
    assert store.folders("t")[0] == base_folder


def test_repeated_upserts_accumulate_in_one_delta_folder(spark, output, rows):
    store = Store(spark, output)
    for n in range(6):
        store.upsert("t", rows(("same", n), (f"k{n}", n)), ["key"])
        store.commit()
    reader = Store(spark, output)
    assert reader.version == 6
    assert len(reader.folders("t")) == 2
    assert content(reader) == [(f"k{n}", n) for n in range(6)] + [("same", 5)]


def test_large_upsert_compacts_table_into_one_folder(spark, output, rows, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 10_000)
    store = Store(spark, output)
    store.upsert("t", rows(("a", 1), ("k0", 9)), ["key"])
    store.upsert("t", rows(*((f"k{n}", n) for n in range(2000))), ["key"])
    assert len(store.folders("t")) == 1
    assert (
        content(store)[:2] == [("a", 1), ("k0", 0)] and store.read("t").count() == 2001
    )


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(
    spark, output, rows, plan_of
):
    store = Store(spark, output)
    expected = {f"k{n}": n for n in range(5000)}
    store.upsert("t", rows(*expected.items()), ["key"])
    (base_folder,) = store.folders("t")
    for n in range(7):
        changes = {f"k{n}": None, "same": n, "k0": 7 if n > 4 else None}
        store.upsert("t", rows(*changes.items()), ["key"], keep=isnotnull("value"))
        expected |= changes
    assert store.folders("t")[0] == base_folder and len(store.folders("t")) == 2
    assert content(store) == sorted(
        (pair for pair in expected.items() if None not in pair), key=repr
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.findall(r"\w*Exchange", plan_of(store.read("t"))) == [
            "BroadcastExchange"
        ]


def test_only_affected_quarter_partitions_are_read_and_rewritten(
    spark, output, monkeypatch, plan_of
):
    store = Store(spark, output)
    store.upsert("t", make_df(spark, "demand_history", series([1] * 9)), REPORT_KEY)
    q1_folder, q2_folder, q3_folder = store.folders("t")
    batch_df = make_df(spark, "demand_history", series([7], "2023-05-01"))
    input_files = store.read_matching("t", batch_df, REPORT_KEY).inputFiles()
    assert input_files and all(q2_folder in path for path in input_files)

    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", 0)
    q3_deletes_df = make_df(spark, "demand_history", series([1] * 3, "2023-07-01"))
    store.upsert("t", batch_df, REPORT_KEY, withdrawn=q3_deletes_df)
    store.commit()
    assert [folder == q1_folder for folder in store.folders("t")] == [True, False]
    assert not {q2_folder, q3_folder} & set(store.folders("t"))
    assert values(store.read("t"), "units_sold") == [1, 1, 1, 1, 7, 1]
    assert "Join" not in plan_of(store.read("t"))
    assert not any(
        q1_folder.startswith(folder) for folder in store.superseded_folders()
    )


def test_next_job_repairs_stale_pointer_after_interrupted_commit(
    spark, output, rows, monkeypatch
):
    store = Store(spark, output)
    store.replace("t", rows(("a", 1)), "csv")
    store.commit()
    store.replace("t", rows(("b", 2)), "csv")
    with monkeypatch.context() as patch:
        patch.setattr(Store, "_move_pointers", lambda _: None)
        store.commit()
    assert csv_lines(get_current_folder(output, "t")) == [{"key": "a", "value": "1"}]
    Store.for_job(spark, "next job", output)
    assert csv_lines(get_current_folder(output, "t")) == [{"key": "b", "value": "2"}]


def test_upsert_rejects_different_merge_key(spark, output, rows):
    store = Store(spark, output)
    for _ in range(2):
        store.upsert("t", rows(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="changed by the key"):
        store.upsert("t", rows(("a", 1)), ["value"])


def test_second_concurrent_writer_fails_to_commit(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert Store(spark, output).marks == {"by": "first"}


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(LookupError, match="no table sales_planning"):
        Store(spark, output).read("sales_planning")


def test_unrelated_files_in_output_folder_are_preserved(spark, output, rows):
    notes_path = Path(output) / "t" / "notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    store = Store(spark, output)
    store.replace("t", rows(("a", 1)))
    store.commit()
    assert notes_path.read_text() == "keep me"
    assert store.superseded_folders() == []
