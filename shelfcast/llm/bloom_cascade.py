"""Exact set membership using a Bloom filter cascade, for a universe of keys known in advance.

Level 0 contains the members. Level 1 contains the false positives of level 0, level 2 the false
positives of level 1, and so on until a level has none. A key is a member if the first level that
rejects it is odd-numbered. See Larisch et al., "CRLite" (2017).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or
from xxhash import xxh3_64_intdigest

from shelfcast.cluster import BROADCAST_LIMIT_BYTES
from shelfcast.llm.runtime import cache_per_worker, stage_to_parquet

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class BloomFilterLevel(NamedTuple):
    """One Bloom filter in the cascade. Each level has its own seed, so collisions do not persist."""

    number: int
    hashes: int
    words: np.ndarray

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is True for every inserted key and for occasional false positives."""
        accepted = np.ones(len(keys), bool)
        for bit_idx in _bits(keys, self.number, self.hashes, len(self.words)):
            accepted &= self.words[bit_idx >> 6] >> (bit_idx & 63) & 1 == 1
        return accepted


def build_cascade(
    members: DataFrame, non_members: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> list[BloomFilterLevel]:
    """Build a cascade that distinguishes two disjoint DataFrames with a string `key` column.

    Keys stay on the executors; only the filters' bit arrays are collected to the driver. These take
    about 1.44 * log2(non_members / members) + 4 bits per member. Raises ValueError if their total
    size would exceed `max_bytes`.
    """
    spark, levels = members.sparkSession, []
    members, non_members = (
        stage_to_parquet(df.select("key"), "keys") for df in (members, non_members)
    )
    while member_count := members.count():
        # Size the first level for fewer false positives than members; later levels use a 50% rate.
        false_positive_rate = (
            0.5
            if levels
            else min(0.5, member_count * math.sqrt(0.5) / max(1, non_members.count()))
        )
        num_hashes = math.ceil(-math.log2(false_positive_rate))
        num_words = math.ceil(member_count * num_hashes / math.log(2) / 64) + 1
        if 8 * num_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"The filters need more than max_bytes, which is {max_bytes}"
            )
        levels.append(_build_level(members, len(levels), num_hashes, num_words))
        false_positives = _filter_matching_keys(
            non_members, cache_per_worker(spark, lambda level=levels[-1]: level)
        )
        members, non_members = stage_to_parquet(false_positives, "keys"), members
    return levels


def contains(levels: list[BloomFilterLevel], keys: pa.Array) -> np.ndarray:
    """Test each key for membership. The result is exact for keys used to build the cascade."""
    encoded = keys.cast(pa.binary()).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
    is_member = np.zeros(len(distinct_keys), bool)
    pending_idx = np.arange(len(distinct_keys))
    for level in levels:
        pending_idx = pending_idx[level.accepts(distinct_keys[pending_idx])]
        is_member[pending_idx] = level.number % 2 == 0
    return is_member[encoded.indices.to_numpy()]


def _build_level(
    keys_df: DataFrame, level_number: int, num_hashes: int, num_words: int
) -> BloomFilterLevel:
    def emit_bit_masks(batches):
        for batch in batches:
            for bit_idx in _bits(
                _keys_to_bytes(batch), level_number, num_hashes, num_words
            ):
                yield pa.record_batch(
                    {"place": bit_idx >> 6, "word": 1 << (bit_idx & 63)}
                )

    bit_masks_df = keys_df.mapInArrow(emit_bit_masks, "place long, word long")
    nonzero_words = (
        bit_masks_df.groupBy("place").agg(bit_or("word").alias("word")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return BloomFilterLevel(level_number, num_hashes, words)


def _filter_matching_keys(keys_df: DataFrame, get_level) -> DataFrame:
    def filter_batches(batches):
        return (
            batch.filter(get_level().accepts(_keys_to_bytes(batch)))
            for batch in batches
        )

    return keys_df.mapInArrow(filter_batches, keys_df.schema)


def _keys_to_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["key"].cast(pa.binary()).to_numpy(zero_copy_only=False)


def _bits(keys: np.ndarray, seed: int, num_hashes: int, num_words: int):
    """Yield the bit indices of all keys, one array per hash function."""
    state = np.fromiter(
        (xxh3_64_intdigest(key, seed) for key in keys), np.uint64, len(keys)
    )
    for _ in range(num_hashes):
        state = state * _GOLDEN_RATIO
        state ^= state >> np.uint64(32)
        yield (state % np.uint64(64 * num_words)).astype(np.int64)
