"""NumPy kernels for substring deduplication: bucketing windows by anchor and sorting suffixes.

A window is the first `depth` bytes of a suffix, and its anchor is its minimizer hash.
"""

from typing import NamedTuple

import numpy as np

from shelfcast.llm.columnar import changes, offsets_to_row_indices

DIGIT_BYTES = 8

# Anchors are computed for this many windows at a time, so the working set fits in the CPU cache.
_CHUNK_SIZE = 2**15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_recurs: np.ndarray


def find_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return, in sorted order, the suffixes whose first `depth` bytes match another in their bucket.

    This is a most-significant-digit radix sort that stops at that depth. Each pass sorts the groups
    that are still tied by their next digit and drops suffixes that have become unique. The groups
    left at the end are exactly the repeated windows. Each bucket must be contiguous in the input.
    """
    digits = _radix_digit_view(data, ">u8")
    suffixes = starts.copy()
    is_group_start = changes(buckets)
    for offset in (*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES):
        digit = digits[suffixes + offset].astype(np.uint64)
        group = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(suffixes) + 1, bool)
        needs_sort[group[changes(digit) & ~is_group_start]] = True
        to_sort = np.flatnonzero(needs_sort[group])
        by_digit = to_sort[np.argsort(digit[to_sort])]
        by_group = np.sort(group[by_digit] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        suffixes[to_sort], digit[to_sort] = (
            suffixes[by_digit[by_group]],
            digit[by_digit[by_group]],
        )
        is_group_start |= changes(digit)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes


def split_into_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, anchor_bytes: int
) -> AnchoredRuns:
    """Split the windows of each text into runs that share an anchor.

    A window's anchor is the minimum hash over its substrings of length `anchor_bytes`. It depends
    only on the window's bytes, so equal windows have equal anchors. Two windows in one run can be
    equal only if `anchor_recurs` is set, meaning the anchor occurs at multiple positions in the run.
    """
    num_windows = max(0, len(data) - depth + 1)
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        result = _find_anchor_changes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + depth - 1],
            depth,
            anchor_bytes,
        )
        change_points.append(chunk_start + result[0])
        anchors.append(result[1])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    # Windows starting at or after a text's limit would cross into the next text.
    limits = np.maximum(offsets[:-1], offsets[1:] - depth + 1)
    bounds = np.sort(np.concatenate([change_points, offsets, limits]))
    bounds = bounds[changes(bounds)]
    row = offsets_to_row_indices(np.searchsorted(bounds, offsets))
    is_within_text = bounds[:-1] < limits[row]
    row = row[is_within_text]
    start = bounds[:-1][is_within_text]
    windows = np.diff(bounds)[is_within_text]
    anchor = anchors[np.searchsorted(change_points, start, side="right") - 1]

    run_starts = np.flatnonzero(changes(row, anchor, start // _CHUNK_SIZE))
    return AnchoredRuns(
        row[run_starts],
        (start - offsets[row])[run_starts],
        np.add.reduceat(windows, run_starts),
        anchor[run_starts],
        np.diff(run_starts, append=len(row)) > 1,
    )


def _find_anchor_changes(
    data: np.ndarray, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices at which the anchor position changes, and those windows' anchors."""
    hashes = _radix_digit_view(data, "<u8") * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> np.uint64(29)
    for step in _doubling_steps(DIGIT_BYTES, anchor_bytes):
        hashes = hashes[:-step] * np.uint64(_HASH_MULTIPLIER + 2 * step) + hashes[step:]
    # Pack the position into the low bits so the minimum also gives its location. Ties go to the leftmost.
    position_mask = np.uint64(2 ** (_CHUNK_SIZE + depth).bit_length() - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(anchor_bytes, depth, covered=1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    change_points = np.flatnonzero(changes(minimizers))
    return change_points, hashes[minimizers[change_points] & position_mask].view(
        np.int64
    )


def _doubling_steps(size: int, target_size: int, covered: int | None = None):
    """Yield the shifts that grow a sliding window from `size` to `target_size` bytes without gaps."""
    covered = covered or size
    while size < target_size:
        yield (step := min(covered, target_size - size))
        size, covered = size + step, covered + step


def _radix_digit_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view that reads the eight bytes at each position as one integer."""
    return np.ndarray(max(0, len(data) - DIGIT_BYTES + 1), dtype, data, strides=(1,))
