"""Test exact substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs, repeats
from shelfcast.llm.columnar import flatten_binary
from shelfcast.llm.suffix_sort import split_into_anchored_runs, find_repeated_suffixes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import to_records, read_table_rows, values

two_letter_bytes = st.text("ab", max_size=60).map(str.encode)


def sliding_windows(data: bytes, window_size: int) -> list[bytes]:
    return [
        data[start : start + window_size]
        for start in range(len(data) - window_size + 1)
    ]


def brute_force_removals(texts, window_size):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        window
        for data in encoded_texts
        for window in sliding_windows(data, window_size)
    )
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, window_size)):
            if counts[window] > 1:
                removal_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield [{"start": run[0], "end": run[-1] + 1} for run in runs], kept_bytes


def compute_removals(spark, texts, window_size, **options):
    deduped_df = repeats.remove_repeats(documents(spark, texts), window_size, **options)
    return values(deduped_df, "removed_spans", "kept_bytes", by=["doc_id"])


@settings(max_examples=200, deadline=None)
@given(two_letter_bytes, st.integers(8, 20))
def test_suffix_sort_returns_only_repeated_windows_in_order(prefix, window_size):
    data = prefix + prefix[::2] + prefix[3:]
    windows = sliding_windows(data, window_size)
    starts = np.arange(len(windows))
    repeated_starts = find_repeated_suffixes(
        np.frombuffer(data, np.uint8), starts, 0 * starts, window_size
    )
    assert len(set(repeated_starts)) == len(repeated_starts)
    assert [windows[start] for start in repeated_starts] == sorted(
        w for w in windows if windows.count(w) > 1
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(two_letter_bytes, min_size=1, max_size=4),
    st.integers(8, 12),
    st.integers(0, 9),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    window_size, texts = anchor_bytes + extra_bytes, [*texts, texts[0] * 2]
    runs = split_into_anchored_runs(
        *flatten_binary(pa.array(texts)), window_size, anchor_bytes
    )
    covered_windows, anchor_by_window = [], {}
    for row, start, count, anchor, may_repeat in zip(*runs, strict=True):
        windows = sliding_windows(texts[row], window_size)[start : start + count]
        assert len(windows) == count and (may_repeat or len(set(windows)) == count)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        covered_windows += windows
    assert covered_windows == [
        window for text in texts for window in sliding_windows(text, window_size)
    ]


def test_repeat_requires_full_window_within_one_document(spark):
    passage = generate_text(1, 80).encode()[:260].hex()[:200]
    other = generate_text(2, 80).encode().hex()[:200]
    texts = [
        f"<{passage}>",
        f"[[{passage}]]",
        other,
        other[:199],
        other[:100],
        other[100:],
    ]
    actual = compute_removals(spark, texts, 200)
    assert actual[:2] == [
        ([{"start": 1, "end": 201}], b"<>"),
        ([{"start": 2, "end": 202}], b"[[]]"),
    ]
    assert actual[2:] == [([], text.encode()) for text in texts[2:]]


def test_handles_edge_case_periodic_and_long_texts(spark):
    long_text = generate_text(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "c" * 150_000,
        "xyz" * 90,
        long_text + long_text[777:1777],
    ]
    assert compute_removals(spark, texts, 200) == list(brute_force_removals(texts, 200))


@pytest.mark.parametrize("bucket_windows", [10**6, 50])
def test_splitting_skewed_buckets_preserves_results(spark, bucket_windows):
    rng = random.Random(4)
    passage = generate_text(4, 40)
    texts = [
        generate_text(n, 8) + passage[rng.randrange(99) :][: rng.randrange(150)]
        for n in range(150)
    ]
    texts = [text + generate_text(-n, 8) for n, text in enumerate(texts)] + [
        texts[0]
    ] * 50
    actual = compute_removals(spark, texts, 60, bucket_windows=bucket_windows)
    assert actual == list(brute_force_removals(texts, 60))


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The non-ASCII characters share their first or last byte, so the repeat starts and ends mid-character.
    texts = ["1é the same middle ä2", "3© the same middle ö4"]
    actual = compute_removals(spark, texts, 10, whole_characters=True)
    assert [kept_bytes.decode() for _, kept_bytes in actual] == ["12", "34"]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    duplicate_text = generate_text(5, 9)
    unique_text = generate_text(6, 9)
    null_id_text = generate_text(7, 9)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, null_id_text),
        (None, None),
    ]
    schema = "doc_id long, text string, row int, edges int, id_hash int, kept_bytes int"
    deduped_df = repeats.remove_repeats(
        table(spark, schema, [(*row, 7, 8, 9, 0) for row in rows]), 20
    )
    actual = values(
        deduped_df, "doc_id", "row", "edges", "id_hash", "kept_bytes", by=()
    )
    expected = [
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
        (None, null_id_text.encode()),
        (None, b""),
    ]
    assert Counter(actual) == Counter(
        (doc_id, 7, 8, 9, data) for doc_id, data in expected
    )
    assert to_records(repeats.remove_repeats(documents(spark, []))) == []


def test_job_matches_brute_force(spark, small_data):
    texts = [row["text"] for row in read_table_rows(small_data, "documents")]
    expected = [
        (
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_removals(texts, 200), strict=True
        )
    ]
    result_df = jobs.repeated_passages(spark, small_data)
    assert values(result_df, *result_df.columns[1:], by=["doc_id"]) == expected
