"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints within Hamming distance d match on at least one of d + 1 bit bands. Each distinct
fingerprint is therefore sent to one shard per band, keyed by that band's bits, so near-duplicates
always share a shard. Each shard is indexed as a BK-tree and probed with its own members. A large
shard is split into several trees, which are broadcast to its other parts, or shuffle joined to them
if too large to broadcast.

A shard's cost is quadratic in its number of trees. When a band value is heavily skewed, the
remaining bits are banded recursively (Manku et al., WWW 2007) to spread it over many shards.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from shelfcast.cluster import broadcast_if_small
from shelfcast.llm.bk_tree import build_tree, search_tree
from shelfcast.llm.components import connected_components, reduce_to_star_edges
from shelfcast.llm.runtime import document_key, stage_to_parquet, utf8_bytes, whole_row
from shelfcast.operators.scaling import look_up, repartition_by_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_TREE_NODES = 8192
MAX_TREES_PER_BUCKET = 8

# At a distance of 2 this leaves 14 unmasked bits, too few for a bucket to exceed two trees.
_MAX_BUCKET_SPLITS = 3


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and
    empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved, and
    sharing an id does not connect different texts. `component_id` is null only if every id in the
    component is null. Other columns are ignored.
    """
    members, groups = _group(documents, shingle_words, max_distance, doc_id, text)
    grouped = look_up(members, groups, ["root"])
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by text hash.
    """
    _, groups = _group(documents, shingle_words, max_distance, doc_id, text)
    key_cols = document_key(doc_id, text)
    canonical_keys = groups.select(xxhash64("first.doc_id"), "first.hash").toDF(
        *key_cols
    )
    keyed_docs = documents.select(*key_cols.values(), whole_row(documents)).toDF(
        *key_cols, "row"
    )
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
    distinct_docs = keyed_docs.withColumn("copy", row_number).filter("copy = 1")
    return distinct_docs.join(canonical_keys, list(key_cols), "left_semi").select(
        "row.*"
    )


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle of `shingle_words`
    words is hashed with XXH64, and a shorter text is a single shingle. A bit is 1 if it is set in
    more than half of the hashes, so a tie gives 0, as does a text without words.
    """

    @arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _compute_simhash(value.as_py(), shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return simhash(utf8_bytes(text))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = MAX_TREE_NODES,
    bucket_trees: int = MAX_TREES_PER_BUCKET,
) -> DataFrame:
    """Return (`node`, `other`) edges with the same connectivity as all pairs within `max_distance` bits.

    Tasks reduce their pairs to star graphs, so a dense cluster yields no more edges than members.
    `tree_nodes` and `bucket_trees` control the work per task and do not affect connectivity.
    """
    num_shards = (max_distance + 1) * max(
        1, math.ceil(4 * fingerprints.count() / tree_nodes)
    )
    buckets = assign_lsh_buckets(fingerprints, max_distance, bucket_trees * tree_nodes)
    members = buckets.select(
        "fingerprint", pmod("bucket", lit(num_shards)).alias("shard")
    )
    part_counts = members.groupBy("shard").agg(
        ceil(count("*") / tree_nodes).alias("parts")
    )
    part = pmod(xxhash64("fingerprint", "shard"), "parts").alias("part")

    @arrow_udf("array<long>")
    def build_tree_edges(node_lists: pa.Array) -> pa.Array:
        edges = [build_tree(nodes.values.to_numpy()) for nodes in node_lists]
        return pa.array(edges, pa.list_(pa.int64()))

    trees = look_up(members, part_counts, ["shard"]).groupBy("shard", "parts", part)
    trees = trees.agg(sort_array(collect_set("fingerprint")).alias("nodes"))
    trees = stage_to_parquet(
        trees.withColumn("edges", build_tree_edges("nodes")), "bk-trees"
    )

    searches = trees.withColumns({"probing_part": col("part"), "probes": col("nodes")})
    multipart_trees = trees.filter("parts > 1")
    probes = multipart_trees.selectExpr(
        "shard", "part AS probing_part", "nodes AS probes"
    )
    cross_part_searches = probes.join(
        broadcast_if_small(multipart_trees), "shard"
    ).filter("probing_part < part")
    searches = repartition_by_key(
        searches.unionByName(cross_part_searches), "shard", "part", "probing_part"
    )
    search_fn = partial(_search_bk_trees, max_distance)
    return searches.select("nodes", "edges", "probes").mapInArrow(
        search_fn, "node long, other long"
    )


def assign_lsh_buckets(
    fingerprints: DataFrame, max_distance: int, limit: int
) -> DataFrame:
    """Assign each distinct `fingerprint` several `bucket` values, so near-duplicates share at least one.

    A bucket with more than `limit` members is split on its unmasked bits. If it is still oversized
    after `_MAX_BUCKET_SPLITS` rounds, it is returned as is.
    """
    members = (
        fingerprints.select("fingerprint").distinct().selectExpr("*", "0L AS mask")
    )
    members, masks = _split_by_band(members, [0], max_distance + 1)
    balanced_dfs = []
    for _ in range(_MAX_BUCKET_SPLITS):
        sizes = members.groupBy("bucket").count()
        hot_keys = stage_to_parquet(
            sizes.filter(col("count") > limit).select("bucket"), "crowded-bands"
        )
        if hot_keys.isEmpty():
            break
        hot_keys = broadcast_if_small(hot_keys)
        balanced_dfs.append(members.join(hot_keys, "bucket", "left_anti"))
        skewed_members = stage_to_parquet(
            members.join(hot_keys, "bucket", "left_semi"), "crowded-fingerprints"
        )
        members, masks = _split_by_band(skewed_members, masks, max_distance + 1)
    return reduce(DataFrame.unionByName, balanced_dfs, members).select(
        "fingerprint", "bucket"
    )


def _split_by_band(
    members: DataFrame, masks: list[int], num_bands: int
) -> tuple[DataFrame, list[int]]:
    """Explode each member into one row per band of its unmasked bits, and also return the new masks."""
    extended_masks = [_extend_mask_per_band(mask, num_bands) for mask in masks]
    mask_lookup = map_from_arrays(lit(masks), lit(extended_masks)).cast(
        "map<long, array<long>>"
    )
    members = members.select(
        "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    return members.withColumn("bucket", bucket), sorted(
        {mask for band_masks in extended_masks for mask in band_masks}
    )


def _extend_mask_per_band(mask: int, num_bands: int) -> list[int]:
    bits = np.int64(1) << np.arange(64)
    return [
        mask | int(band.sum())
        for band in np.array_split(bits[bits & mask == 0], num_bands)
    ]


def _group(
    documents: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its group's `root` fingerprint, and each group's canonical (`first`) row."""
    fingerprints = documents.select(
        col(doc_id).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    fingerprints = stage_to_parquet(fingerprints, "fingerprints")
    roots = connected_components(find_near_duplicate_edges(fingerprints, max_distance))
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    canonical_doc = F.min(_dedup_sort_key(col("doc_id"), col("text_hash")))
    return members, members.groupBy("root").agg(canonical_doc.alias("first"))


def _dedup_sort_key(doc_id: Column, text_hash: Column) -> Column:
    return struct(
        doc_id.isNull().alias("last"), doc_id.alias("doc_id"), text_hash.alias("hash")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    bit_votes = np.zeros(64, np.int64)
    for hash_batch in batched(hashes, 2**15 - 1):
        bits = np.unpackbits(np.array(hash_batch, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16)
        bit_votes -= len(hash_batch)
    return np.packbits(bit_votes > 0).tobytes()


def _search_bk_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        star_edges = []
        for row in zip(*batch.columns, strict=True):
            nodes, edges, probes = (cell.values.to_numpy() for cell in row)
            probe_idx, node_idx = search_tree(nodes, edges, probes, radius)
            star_edges.append(reduce_to_star_edges(probes[probe_idx], nodes[node_idx]))
        leaves, roots = reduce_to_star_edges(*np.concatenate(star_edges, axis=1))
        yield pa.record_batch({"node": leaves, "other": roots})
