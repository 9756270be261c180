"""The byte pair encoding merge loop, vectorised over many pieces of text.

Pieces of similar length are bucketed into the rows of a padded matrix. At each step, every row
merges its leftmost lowest-rank pair, the matrix shrinks by one column, and finished rows are
removed. A merged token's id is its rank.
"""

import heapq

import numpy as np

from shelfcast.llm.columnar import lengths_to_offsets, iter_chunk_slices

# Sentinel for padding in id arrays and for unmergeable pairs in rank arrays.
NO_RANK = np.iinfo(np.int32).max
# Merging a matrix row is quadratic in its width, so longer pieces use a heap instead.
MAX_ROW_WIDTH = 4096
MAX_MATRIX_CELLS = 2**18

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class PairRankTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (4 * len(pair_ranks) + 1).bit_length()
        self._keys = np.full(2**self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(2**self._bits, NO_RANK, np.int32)
        keys = np.array(list(pair_ranks), np.int64)
        values = np.array(list(pair_ranks.values()), np.int32)
        while len(keys):
            slots = self._find(keys)
            self._keys[slots] = keys
            is_inserted = self._keys[slots] == keys
            self._ranks[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `NO_RANK` if it cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._find(keys.ravel())].reshape(keys.shape)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot by linear probing, or the first empty slot if it is absent."""
        slots = (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero(
            (stored_keys != keys) & (stored_keys != _EMPTY_SLOT)
        )
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != _EMPTY_SLOT)
            ]
        return slots


class PairMerger:
    """Encodes pieces of text as token ids. The vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._pairs = PairRankTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their offsets for pieces given as flat bytes and offsets."""
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for width in np.unique(widths[(widths > 1) & (widths <= MAX_ROW_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            for chunk in iter_chunk_slices(widths[bucket], MAX_MATRIX_CELLS):
                columns = np.arange(lengths[bucket[chunk]].max() + 1)
                is_filled = columns < lengths[bucket[chunk], None]
                positions = (starts[bucket[chunk], None] + columns)[is_filled]
                matrix = np.full(is_filled.shape, NO_RANK, np.int32)
                matrix[is_filled] = ids[positions]
                ids[positions] = self._merge_rows(matrix)[is_filled]
        for piece_index in np.flatnonzero(widths > MAX_ROW_WIDTH):
            span = slice(offsets[piece_index], offsets[piece_index + 1])
            ids[span] = self._merge_by_heap(data[span].tobytes())
        is_token = ids != NO_RANK
        return ids[is_token], lengths_to_offsets(is_token)[offsets]

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge each matrix row until no mergeable pair remains. The last column must be padding."""
        result, active_rows = np.full_like(ids, NO_RANK), np.arange(len(ids))
        ranks = self._pairs.rank(ids, np.roll(ids, -1, axis=1))
        while len(active_rows):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(active_rows)), merge_pos]
            can_merge = merged_ids != NO_RANK
            if not can_merge.all():
                result[active_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
                active_rows, ids, ranks, merge_pos, merged_ids = (
                    x[can_merge]
                    for x in (active_rows, ids, ranks, merge_pos, merged_ids)
                )
            is_before_merge = np.arange(ids.shape[1] - 1) < merge_pos[:, None]
            ids = np.where(is_before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(is_before_merge, ranks[:, :-1], ranks[:, 1:])
            row_indices = np.arange(len(active_rows))
            ids[row_indices, merge_pos] = merged_ids
            ranks[row_indices, merge_pos] = self._pairs.rank(
                merged_ids, ids[row_indices, merge_pos + 1]
            )
            # For a merge in the first column, index -1 wraps to the padding, which never merges.
            ranks[row_indices, merge_pos - 1] = self._pairs.rank(
                ids[row_indices, merge_pos - 1], merged_ids
            )
        return result

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply the same merges as `_merge_rows` to one long piece, using a min-heap.

        Returns each token's id at the position of its first byte, and `NO_RANK` elsewhere.
        """
        token_ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap = []

        def push_pair(start: int) -> None:
            if start >= 0 and token_ends[start] < len(piece):
                end = token_ends[token_ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if start < middle < end and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_pair(start)
                push_pair(prev_starts[start])
        return [
            self._ranks[piece[start:end]] if end else NO_RANK
            for start, end in enumerate(token_ends)
        ]
