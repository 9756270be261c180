"""Cache tokenization results per distinct word, so that tokenizing a full corpus stays cheap.

A word is the span between two boundaries, with a boundary before every space that follows a
non-whitespace character. If a tokenizer's tokens never cross such a boundary, the tokens of a text
are the concatenated tokens of its words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.columnar import flatten_binary, to_binary_array

MAX_CACHE_BYTES = 64 * 2**20

_WHITESPACE_BYTES = [
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of words and each text's offsets into it."""
    data, offsets = flatten_binary(texts)
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for char_bytes in _WHITESPACE_BYTES:
        is_whitespace_suffix[
            char_bytes[-2] if char_bytes[1:] else slice(None), char_bytes[-1]
        ] = True
    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~is_whitespace_suffix[data[spaces - 2], data[spaces - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Caches the result of `compute` per word. The cache is cleared once it exceeds `max_bytes`."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array with one result per word, and each text's offsets into it."""
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._forget()
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        # Probe in this direction to build the hash table on the batch's words, not the whole cache.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        word_bytes = new_words.to_numpy(zero_copy_only=False)
        new_results = self._compute(
            [word.decode(errors="replace") for word in word_bytes]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, new_results])
        # Arrow's memory pool would otherwise retain every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._results.take(cache_indices[encoded.indices.to_numpy()]), offsets

    def _forget(self) -> None:
        self._words, self._results = pa.array([], pa.binary()), self._compute([])
