"""Read input tables as streams and apply each micro-batch to a store."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.cluster import cached
from shelfcast.schemas import require_columns
from shelfcast.sources.filesystem import FileSystem
from shelfcast.sources.store import Store
from shelfcast.sources.tables import table_path


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    By default the stream processes all available files and terminates. With a `poll_interval`
    such as `1 minute`, it polls for new files until it is stopped.
    """

    files_per_batch: int = 10_000
    poll_interval: str | None = None


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    trigger_config: Pace,
    required_columns: Iterable[str] | None = None,
) -> DataFrame:
    """Stream an input table with an explicit schema. Existing files must have the required columns."""
    path = table_path(data_dir, table)
    try:
        require_columns(
            spark.read.parquet(path).columns, required_columns or schema.names, table
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if not FileSystem(spark, path).is_folder(path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    return reader.parquet(path)


def run_stream(
    job_name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Store, DataFrame], None],
    output_dir: str | None,
    trigger_config: Pace,
) -> Store:
    """Run a streaming query, committing each micro-batch atomically to the job's store.

    Each batch is cached, so it is read once however often `apply_batch` uses it. On restart, Spark
    replays the in-flight batch; commits are idempotent, so an already committed batch is skipped.
    """
    spark = stream_df.sparkSession
    store_root = Store.for_job(spark, job_name, output_dir).root

    def commit_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        store = Store(batch_df.sparkSession, store_root)
        progress = {"last_batch": batch_id}
        if store.marks.get(job_name) == progress:
            # Force evaluation: Spark only updates streaming aggregation state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df):
            apply_batch(store, batch_df)
        store.commit(**{job_name: progress})

    interval = trigger_config.poll_interval
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger_options)
    )
    query = writer.start(checkpointLocation=f"{store_root}/_streams/{job_name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if job_name not in Store(spark, store_root).marks:
        commit_batch(spark.createDataFrame([], stream_df.schema), None)
    return Store(spark, store_root)
