"""Pack documents into fixed-length training sequences with as little padding as possible.

A document is split only if it is longer than a sequence.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from shelfcast.llm.bin_search import select_emptiest_bin_pieces, pack_bins
from shelfcast.llm.columnar import (
    flatten_lists,
    concat_adjacent_lists,
    lengths_of,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    offsets_to_row_indices,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.runtime import (
    cache_per_worker,
    read_tokenizer_file,
    stage_to_parquet,
    utf8_bytes,
)
from shelfcast.llm.word_memo import WordCache

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PIECES_PER_POOL = 2**14

# The least-filled sequences from this many pools are merged into one pool at the next level.
_POOL_MERGE_FACTOR = 32
# Safe as a separator because a word never contains a visible character followed by a space.
_WORD_SEPARATOR = "| "
_WORDS_PER_CALL = 256


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    tokenizer_file: str = TOKENIZER_FILE,
    end_id: int = END_OF_DOCUMENT_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian unsigned 32-bit integers. Other columns are ignored. A null or empty text
    yields one piece containing only `end_id`. Rows with null or duplicate ids are processed as usual.

    `tokenizer_file` must be a `tokenizers` library file whose tokenizer starts a new token at every
    space after a word, as word-level and byte-level vocabularies do.
    """
    content = read_tokenizer_file(tokenizer_file)
    get_word_cache = cache_per_worker(
        documents.sparkSession, lambda: _build_word_tokenizer(content)
    )

    def tokenize_batches(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(lengths_of(batch["text"])):
                ids, offsets = flatten_lists(
                    concat_adjacent_lists(
                        *get_word_cache().look_up(batch["text"][chunk])
                    )
                )
                ids = np.insert(ids.to_numpy(), offsets[1:], end_id).astype("<u4")
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(doc_lengths // -capacity)
                doc_index = offsets_to_row_indices(lengths_to_offsets(piece_counts))
                piece_index = concat_ranges(0 * piece_counts, piece_counts)
                piece_lengths = np.minimum(
                    capacity, doc_lengths[doc_index] - piece_index * capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": piece_index * capacity,
                        "length": piece_lengths,
                        "ids": to_binary_array(
                            ids.view(np.uint8), 4 * lengths_to_offsets(piece_lengths)
                        ),
                    }
                )

    texts = documents.select(
        col(id_col).alias("doc_id"), utf8_bytes(text_col).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and an `offset` in that sequence.

    Rows are distributed evenly, regardless of content, into pools of about `pieces_per_pool`, and
    each pool is packed by `bin_search`. The least-filled sequences are then repacked in
    progressively fewer pools until one remains; repacking never adds a sequence. Offsets are
    contiguous from 0. Every row, including duplicates, is placed exactly once and keeps its other
    columns; existing `sequence_id` and `offset` columns are replaced. A length outside the range
    1 to `capacity` raises an error.
    """
    pooled, num_pools = _assign_pools(
        pieces.drop("sequence_id", "offset"), pieces_per_pool
    )
    repack_limit = math.ceil(pieces_per_pool / _POOL_MERGE_FACTOR)
    placement_schema = StructType.fromDDL(
        "sequence_id long, offset long, is_open boolean"
    )
    schema = StructType([*pooled.schema, *placement_schema]).toNullable()

    def pack_pools(df: DataFrame, num_pools: int) -> DataFrame:
        def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
            pool = pool.sort_by("n")
            sizes = (
                pa.Table.from_struct_array(pool["row"])["length"]
                .fill_null(0)
                .to_numpy()
            )
            if sizes.min() < 1 or sizes.max() > capacity:
                raise ValueError(f"Every piece needs a length from 1 to {capacity}")
            previous_ids = (
                pool["sequence_id"].to_numpy()
                if "sequence_id" in pool.schema.names
                else None
            )
            bins, offsets = pack_bins(sizes, capacity, previous_ids)
            # A sequence never spans pools, so reusing its id cannot collide with another pool.
            sequence_ids = (
                bins * num_pools + key[0].as_py()
                if previous_ids is None
                else np.unique(previous_ids)[bins]
            )
            is_open = select_emptiest_bin_pieces(bins, sizes, capacity, repack_limit)
            passthrough_cols = {name: pool[name] for name in ("row", "n", "pool")}
            return pa.table(
                passthrough_cols
                | {"sequence_id": sequence_ids, "offset": offsets, "is_open": is_open}
            )

        # Pools are small but slow to pack, so AQE must not coalesce their partitions.
        num_partitions = min(
            num_pools, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return (
            df.repartitionById(num_partitions, "pool")
            .groupBy("pool")
            .applyInArrow(pack_pool, schema)
        )

    packed = pack_pools(pooled, num_pools)
    closed_dfs = []
    while num_pools > 1:
        packed, num_pools = stage_to_parquet(packed, "sequences"), math.ceil(
            num_pools / _POOL_MERGE_FACTOR
        )
        closed_dfs.append(packed.filter("NOT is_open"))
        packed = pack_pools(
            packed.filter("is_open").withColumn("pool", col("pool") % num_pools),
            num_pools,
        )
    return reduce(DataFrame.union, closed_dfs, packed).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, `length` and `pieces` metadata."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _assign_pools(pieces: DataFrame, pieces_per_pool: int) -> tuple[DataFrame, int]:
    """Return the pieces as `row` structs with a unique id `n` and a `pool`, and the pool count."""
    numbered = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("n")
    )
    # Materialise the generated ids so that they stay stable across task retries.
    numbered = stage_to_parquet(numbered, "pieces")
    num_pools = max(1, math.ceil(numbered.count() / pieces_per_pool))
    return (
        numbered.withColumn("pool", pmod(xxhash64("n"), lit(num_pools)).cast("int")),
        num_pools,
    )


def _build_word_tokenizer(content: bytes) -> WordCache:
    """Build a cache that tokenizes unseen words in batches, with a separator token after each."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
    separator_id = tokenizer.token_to_id(_WORD_SEPARATOR)

    def tokenize(words: list[str]) -> pa.Array:
        token_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            joined_words = _WORD_SEPARATOR.join(
                [*words[start : start + _WORDS_PER_CALL], ""]
            )
            token_ids += tokenizer.encode_batch_fast(
                [joined_words], add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, np.int32)
        word_ends = np.flatnonzero(ids == separator_id)
        return to_list_array(
            ids[ids != separator_id],
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    return WordCache(tokenize)
