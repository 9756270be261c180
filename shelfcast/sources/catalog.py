"""Register the stored fact table and its planning views as persistent views in Spark's catalog."""

from typing import Any

from shelfcast.operators.portable_views import planning_views
from shelfcast.operators.reports import FACT_TABLE
from shelfcast.sources.filesystem import FileSystem
from shelfcast.sources.store import FOLDERS_IN_USE_KEY, RETAINED_MARKER, Store


def commit_fact(store: Store, database: str | None = None, **marks: Any) -> None:
    """Commit the store and point the catalog views at the fact table's current files.

    `database` is saved in the commit metadata, so later jobs that write the table also refresh its
    views. Folders referenced by the views stay marked as in use until the views are replaced.
    """
    databases = sorted({*store.marks.get("catalog_databases", []), database} - {None})
    store.commit(**marks, catalog_databases=databases)
    if (
        database
        or databases
        and store.marks.get(FOLDERS_IN_USE_KEY) != store.folders(FACT_TABLE)
    ):
        for name in databases:
            _register_catalog_views(store, name)
        store.commit(**{FOLDERS_IN_USE_KEY: store.folders(FACT_TABLE)})


def _register_catalog_views(store: Store, database: str) -> None:
    """Create or replace the fact table view and the planning views in `database`.

    The fact table is a view over its files, so repointing it is atomic and copies no data.
    """
    views = planning_views(f"{database}.{FACT_TABLE}", quote="`")
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, query in {
        FACT_TABLE: _build_read_query(store, FACT_TABLE),
        **views,
    }.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def _build_read_query(store: Store, name: str) -> str:
    """Build a SQL query equivalent to `Store.read`."""
    table, df = store[name], store.read(name)
    if df.isEmpty():
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in df.dtypes
        )
        return f"SELECT {nulls} WHERE false"
    table_uri = FileSystem(store.spark, store.root).full_address(f"{store.root}/{name}")
    columns = ", ".join(df.columns)
    partitions = ",".join(table.slices.values())
    if not table.changes:
        return f"SELECT {columns} FROM parquet.`{table_uri}/{{{partitions}}}`"
    changed_sql = f"SELECT {columns} FROM parquet.`{table_uri}/{table.changes}` WHERE {RETAINED_MARKER}"
    join_condition = " AND ".join(
        f"old.{column} <=> new.{column}" for column in table.key
    )
    unchanged_sql = f"""
        SELECT /*+ BROADCAST(new) */ {columns} FROM parquet.`{table_uri}/{{{partitions}}}` old
        ANTI JOIN parquet.`{table_uri}/{table.changes}` new ON {join_condition}"""
    return f"{changed_sql} UNION ALL {unchanged_sql}" if partitions else changed_sql
