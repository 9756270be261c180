"""Exact substring deduplication: remove every repeated passage in a corpus by suffix sorting.

Suffixes are compared only on their first `min_bytes`, called a window. Shuffling one row per suffix
would be many times the size of the corpus, so consecutive windows are shuffled together as runs:

1. Windows are bucketed by anchor (see `suffix_sort.split_into_anchored_runs`). At first only the
   anchors are shuffled. A run whose anchor is unique needs no sorting, which eliminates most runs.
2. The remaining candidate runs are extracted from their texts. Identical runs are deduplicated into
   one row with a count, so any number of copies costs the same as one.
3. Oversized buckets are split using progressively longer anchors, up to the whole window if needed.
4. Tasks radix sort the suffixes of complete buckets and emit the unique windows.
5. All other windows of the candidate runs are duplicates, and their bytes are removed.

Hashes only determine a window's bucket. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    flatten,
    lit,
    struct,
)

from shelfcast.cluster import broadcast_if_small
from shelfcast.llm.columnar import (
    changes,
    flatten_binary,
    flatten_lists,
    lengths_of,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    offsets_to_row_indices,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.runtime import document_key, stage_to_parquet, utf8_bytes, whole_row
from shelfcast.llm.suffix_sort import (
    DIGIT_BYTES,
    split_into_anchored_runs,
    find_repeated_suffixes,
)
from shelfcast.operators.scaling import look_up, repartition_by_key

MIN_REPEAT_BYTES = 200
MAX_BUCKET_WINDOWS = 2**17

_DOCUMENT_KEY_COLUMNS = ["id_hash", "text_hash"]
_LOCATION_SCHEMA = "id_hash long, text_hash long, start long, windows long"
_RUN_SCHEMA = f"{_LOCATION_SCHEMA}, anchor long, bytes binary, copies long"
_REMOVAL_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    spans_col: str = "removed_spans",
    kept_col: str = "kept_bytes",
    bucket_windows: int = MAX_BUCKET_WINDOWS,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    Adds `spans_col`, the maximal removed spans as [`start`, `end`) byte offsets, and `kept_col`,
    the remaining bytes. Existing columns with these names are replaced; others are unchanged.

    - All occurrences are removed, including the first. They may overlap or be in the same document,
      but never cross document boundaries. Matching is always against the original input.
    - Every input row is returned once. Each row is a separate document regardless of its id, so
      duplicate rows match each other. A null text is treated as empty, and a text shorter than
      `min_bytes` is never changed.
    - With `whole_characters`, a character that loses any byte is removed entirely, so the output
      is valid UTF-8.

    `bucket_windows` is the size above which a bucket is split. It does not affect the result.
    """
    if min_bytes < DIGIT_BYTES:
        raise ValueError(f"min_bytes must be at least {DIGIT_BYTES}")
    key_cols = [
        column.alias(name) for name, column in document_key(doc_id, text).items()
    ]
    texts = documents.select(*key_cols, utf8_bytes(text).alias("bytes"))
    initial_length, *longer_lengths = _anchor_lengths(min_bytes)

    candidates = stage_to_parquet(
        _find_runs_with_shared_anchor(texts, min_bytes, initial_length), "suspect-runs"
    )
    runs_by_doc = candidates.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("start", "windows", "anchor")).alias("runs")
    )
    runs = look_up(texts, runs_by_doc, _DOCUMENT_KEY_COLUMNS).mapInArrow(
        partial(_extract_runs, min_bytes), _RUN_SCHEMA
    )
    bucketed_runs = _assign_balanced_buckets(
        runs, min_bytes, longer_lengths, bucket_windows
    )
    sorted_runs = repartition_by_key(bucketed_runs, "anchor").sortWithinPartitions(
        "anchor"
    )
    unique_windows = sorted_runs.mapInArrow(
        partial(_find_unique_windows, min_bytes), _LOCATION_SCHEMA
    )

    def to_bounds(df: DataFrame, kind: str) -> DataFrame:
        pair = array("start", col("start") + col("windows")).alias("pair")
        return df.select(
            *_DOCUMENT_KEY_COLUMNS, struct(lit(kind == "alone"), pair).alias("edges")
        )

    bounds = (
        to_bounds(candidates, "suspect")
        .union(to_bounds(unique_windows, "alone"))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
    )
    bounds = bounds.agg(flatten(collect_set("edges")["pair"]).alias("edges"))
    keyed_docs = documents.select(*key_cols, whole_row(documents).alias("row"))
    keyed_docs = look_up(keyed_docs, bounds, _DOCUMENT_KEY_COLUMNS, "left")

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(contents: pa.Array, doc_bounds: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(lengths_of(contents))
        return pa.concat_arrays(
            [
                _remove_repeated_spans(
                    contents[chunk], doc_bounds[chunk], min_bytes, whole_characters
                )
                for chunk in chunks
            ]
        )

    cleaned = keyed_docs.select(
        "row", remove_spans(col("row")[text].cast("binary"), "edges").alias("removal")
    )
    row = (
        col("row")
        .withField(spans_col, cleaned["removal.spans"])
        .withField(kept_col, cleaned["removal.kept"])
    )
    return cleaned.select(row.alias("row")).select("row.*")


def _anchor_lengths(depth: int) -> list[int]:
    """Return increasing anchor lengths up to the window size. Each step makes runs a quarter as long."""
    lengths = [max(DIGIT_BYTES, min(32, depth // 4))]
    while lengths[-1] < depth:
        lengths.append(depth - (depth - lengths[-1]) // 4)
    return lengths


def _find_runs_with_shared_anchor(
    texts: DataFrame, depth: int, anchor_bytes: int
) -> DataFrame:
    """Return the locations of all runs whose anchor occurs more than once in the corpus."""

    def find_runs(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(lengths_of(batch["bytes"])):
                runs = split_into_anchored_runs(
                    *flatten_binary(batch["bytes"][chunk]), depth, anchor_bytes
                )
                keys = {
                    name: batch[name][chunk].to_numpy()[runs.row]
                    for name in _DOCUMENT_KEY_COLUMNS
                }
                order = np.argsort(runs.anchor, kind="stable")
                is_first = np.empty(len(order), bool)
                is_first[order] = is_group_start = changes(runs.anchor[order])
                anchor_recurs = runs.anchor_recurs.copy()
                anchor_recurs[order] |= ~(is_group_start & np.roll(is_group_start, -1))
                # Later runs of an anchor are already known candidates, so salt them to avoid skew.
                salt = np.where(is_first, 0, keys["id_hash"] % 2**15 + 1)
                location = {
                    "start": runs.start,
                    "windows": runs.windows,
                    "anchor": runs.anchor,
                }
                yield pa.record_batch(
                    keys | location | {"recurs": anchor_recurs, "salt": salt}
                )

    runs = texts.mapInArrow(
        find_runs, f"{_LOCATION_SCHEMA}, anchor long, recurs boolean, salt long"
    )
    anchor_count = count("*").over(Window.partitionBy("anchor", "salt"))
    candidates = runs.withColumn("peers", anchor_count).filter("recurs OR peers > 1")
    return candidates.select(*_DOCUMENT_KEY_COLUMNS, "start", "windows", "anchor")


def _extract_runs(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode texts and their run locations into one row per run."""
    for batch in batches:
        for chunk in iter_chunk_slices(lengths_of(batch["bytes"])):
            runs, offsets = flatten_lists(batch["runs"][chunk])
            start, windows, anchor = (field.to_numpy() for field in runs.flatten())
            columns = _build_run_columns(
                batch[chunk],
                offsets_to_row_indices(offsets),
                start,
                windows,
                anchor,
                depth,
            )
            yield pa.record_batch(columns | {"copies": np.ones(len(runs), np.int64)})


def _split_runs(
    depth: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split runs using a longer anchor. Most results are identical, so deduplicate them map-side."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["windows"].to_numpy() * depth):
            parent_runs = batch[chunk]
            runs = split_into_anchored_runs(
                *flatten_binary(parent_runs["bytes"]), depth, anchor_bytes
            )
            columns = _build_run_columns(
                parent_runs, runs.row, runs.start, runs.windows, runs.anchor, depth
            )
            columns["start"] = runs.start + parent_runs["start"].to_numpy()[runs.row]
            codes = columns["bytes"].dictionary_encode().indices.to_numpy()
            copies = np.bincount(
                codes, parent_runs["copies"].to_numpy()[runs.row]
            ).astype(np.int64)
            distinct_runs = pa.record_batch(columns).take(
                np.unique(codes, return_index=True)[1]
            )
            yield distinct_runs.append_column("copies", pa.array(copies))


def _build_run_columns(
    texts: pa.RecordBatch, row, start, windows, anchor, depth: int
) -> dict:
    data, offsets = flatten_binary(texts["bytes"])
    flat_start = offsets[row] + start
    spans = map(slice, flat_start.tolist(), (flat_start + windows + depth - 1).tolist())
    run_bytes = pa.array(map(data.tobytes().__getitem__, spans), pa.binary())
    keys = {name: texts[name].take(row) for name in _DOCUMENT_KEY_COLUMNS}
    return keys | {
        "start": start,
        "windows": windows,
        "anchor": anchor,
        "bytes": run_bytes,
    }


def _assign_balanced_buckets(
    runs: DataFrame, depth: int, anchor_lengths: list[int], max_windows: int
) -> DataFrame:
    """Deduplicate runs and split buckets until each is within `max_windows` or has one window hash."""
    balanced_dfs, runs = [], _deduplicate_runs(runs)
    for anchor_bytes in anchor_lengths:
        sizes = runs.groupBy("anchor").agg(F.sum("windows").alias("windows"))
        hot_keys = stage_to_parquet(
            sizes.filter(col("windows") > max_windows).select("anchor"),
            "crowded-buckets",
        )
        if hot_keys.isEmpty():
            break
        hot_keys = broadcast_if_small(hot_keys)
        balanced_dfs.append(runs.join(hot_keys, "anchor", "left_anti"))
        skewed_runs = runs.join(hot_keys, "anchor", "left_semi")
        runs = _deduplicate_runs(
            skewed_runs.mapInArrow(
                partial(_split_runs, depth, anchor_bytes), _RUN_SCHEMA
            )
        )
    return reduce(DataFrame.unionByName, balanced_dfs, runs)


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Merge identical runs into one row. Its location is only meaningful when `copies` is 1."""
    location_aggs = (
        F.min(name).alias(name) for name in (*_DOCUMENT_KEY_COLUMNS, "start", "windows")
    )
    distinct_runs = runs.groupBy("anchor", "bytes").agg(
        *location_aggs, F.sum("copies").alias("copies")
    )
    return stage_to_parquet(distinct_runs, "distinct-runs")


def _find_unique_windows(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of anchor-ordered runs and yield the ranges of windows that occur only once."""
    for runs in _rebatch_by_bucket(batches):
        data, offsets = flatten_binary(runs["bytes"])
        is_single_copy = runs["copies"].to_numpy() == 1
        bucket = np.cumsum(changes(runs["anchor"].to_numpy()))
        # Skip buckets in which every run has duplicates, since none of their windows can be unique.
        windows = runs["windows"].to_numpy() * np.isin(bucket, bucket[is_single_copy])
        run_idx, starts = offsets_to_row_indices(
            lengths_to_offsets(windows)
        ), concat_ranges(offsets[:-1], windows)
        is_repeated = np.zeros(len(data), bool)
        is_repeated[find_repeated_suffixes(data, starts, bucket[run_idx], depth)] = True
        is_unique = is_single_copy[run_idx] & ~is_repeated[starts]
        run_idx, starts = run_idx[is_unique], starts[is_unique]
        range_starts = np.flatnonzero(changes(starts - np.arange(len(starts))))
        run_idx, lengths = run_idx[range_starts], np.diff(
            range_starts, append=len(starts)
        )
        start = (
            runs["start"].to_numpy()[run_idx] + starts[range_starts] - offsets[run_idx]
        )
        keys = {name: runs[name].take(run_idx) for name in _DOCUMENT_KEY_COLUMNS}
        yield pa.record_batch(keys | {"start": start, "windows": lengths})


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-ordered runs into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        runs = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(changes(runs["anchor"].to_numpy()))
        sizes = np.add.reduceat(runs["windows"].to_numpy(), bucket_starts)
        *complete_chunks, last_chunk = iter_chunk_slices(sizes, MAX_BUCKET_WINDOWS)
        for chunk in complete_chunks:
            yield runs[bucket_starts[chunk.start] : bucket_starts[chunk.stop]]
        pending = [runs[bucket_starts[last_chunk.start] :]]
    yield from pending


def _remove_repeated_spans(
    texts: pa.Array, bounds: pa.Array, depth: int, whole_characters: bool
) -> pa.Array:
    """Remove repeated spans, given the bounds of the candidate runs and the unique ranges in them.

    Each bound toggles between repeated and unique, so the sorted bounds pair up into repeated ranges.
    """
    data, offsets = flatten_binary(texts)
    bounds, bound_offsets = flatten_lists(bounds)
    row = offsets_to_row_indices(bound_offsets)
    range_start, range_end = np.sort(bounds.to_numpy() + offsets[row]).reshape(-1, 2).T
    is_nonempty = range_start < range_end
    row = row[::2][is_nonempty]
    start = range_start[is_nonempty]
    end = range_end[is_nonempty] + depth - 1
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]
    is_span_start = changes(row)
    is_span_start[1:] |= start[1:] > end[:-1]
    row = row[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]

    segment_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [to_list_array(spans, span_offsets), kept_bytes], ["spans", "kept"]
    )
