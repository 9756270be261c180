"""Spark helpers for staging tables that survive executor loss and caching objects per worker."""

import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from shelfcast.cluster import new_run_dir
from shelfcast.llm.columnar import CHUNK_BYTES, lengths_of, iter_chunk_slices

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Some rows hold a whole block of vectors, so start size checks at the first row of each row group.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def stage_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder under `spark.checkpoint.dir` and read them from there.

    Unlike a checkpoint, the table is compressed and can be read by column. The shuffle files that
    led to it are released at once, and the folder is removed when the application ends.
    """
    spark = df.sparkSession
    staging_dir = new_run_dir(spark, name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(staging_dir)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(staging_dir)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result.

    `factory` is broadcast with everything it references, which must therefore be of bounded size.
    """
    broadcast_cache = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create():
        cache = broadcast_cache.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def portion_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    budget: int = CHUNK_BYTES,
) -> Callable:
    """Create an Arrow UDF for large values that yields each chunk's result as soon as it is computed.

    `function` must be deterministic. The UDF is marked nondeterministic only to stop Spark from
    re-evaluating it for each reference to its result.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                function(batch[chunk])
                for chunk in iter_chunk_slices(lengths_of(batch), budget)
            )
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def read_tokenizer_file(name: str) -> bytes:
    """Read a tokenizer file by path, falling back to the TOKENIZER_DIR directory."""
    path = Path(name)
    if not path.exists():
        path = Path(os.environ.get("TOKENIZER_DIR", "")) / name
    return path.read_bytes()


def utf8_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text), lit("")).cast("binary")


def document_key(doc_id: str, text: str) -> dict[str, Column]:
    """Return a composite key that distinguishes documents even if their ids are null or duplicated."""
    return {"id_hash": xxhash64(doc_id), "text_hash": xxhash64(text)}


def whole_row(df: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with temporary columns."""
    return struct(df["*"])
