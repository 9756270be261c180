"""Count unigram tokenizer tokens per text without materialising the tokens.

An Aho-Corasick automaton finds all vocabulary matches. A Viterbi pass over them stores only the
best score and its token count at each position, so no lattice or backtracking is needed.
"""

import heapq
import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.columnar import apply_in_chunks, lengths_to_offsets
from shelfcast.llm.runtime import cache_per_worker, read_tokenizer_file, utf8_bytes
from shelfcast.llm.word_memo import WordCache

MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's space marker, and the penalty below the minimum score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(
    documents: DataFrame,
    model_file: str = MODEL_FILE,
    text_col: str = "text",
    count_col: str = "n_tokens",
) -> DataFrame:
    """Add `count_col`, the number of tokens in the best segmentation of each full text.

    The vocabulary, scores and normalisation come from a SentencePiece model file, which is treated
    as a unigram model regardless of its type. Scores are summed in double precision.

    - Ties between paths are broken in favour of the longer final piece.
    - An out-of-vocabulary character counts as one token per UTF-8 byte if the model has byte
      pieces. Otherwise each consecutive run of such characters counts as one token.
    - A null or empty text has 0 tokens.

    All rows and other columns are preserved. An existing `count_col` is overwritten.
    """
    content = read_tokenizer_file(model_file)
    get_counter = cache_per_worker(
        documents.sparkSession, lambda: _TextTokenCounter(content)
    )

    @arrow_udf("long")
    def count_pieces(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(get_counter().count, texts)

    return documents.withColumn(count_col, count_pieces(utf8_bytes(text_col)))


class ViterbiCounter:
    """Counts tokens in normalised text, given a score for each vocabulary piece."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of the text."""
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        ends_known = [True] * (len(text) + 1)
        for last_index, (length, score, is_known) in self._matches(text):
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if is_known:
                    added = 1
                elif self._byte_fallback:
                    added = len(text[last_index].encode())
                else:
                    added = int(ends_known[start])
                best_scores[end], counts[end], ends_known[end] = (
                    path_score,
                    counts[start] + added,
                    is_known,
                )
        return counts[-1]

    def _matches(self, text: str):
        """Return matches ordered by end position, longest first. Tie-breaking relies on this."""
        matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown = (1, self._unknown_score, False)
        unknown_matches = (
            (i, unknown) for i, char in enumerate(text) if char not in self._characters
        )
        return heapq.merge(matches, unknown_matches, key=lambda match: match[0])


class _TextTokenCounter:
    """Applies the model's normalisation to Arrow arrays of texts and counts their tokens."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        self._counter = ViterbiCounter(
            scores, byte_fallback=any(map(model.is_byte, piece_ids))
        )
        spans_words = " " not in scores or any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self._memo = None if spans_words else WordCache(self._count_each)

    def count(self, texts: pa.Array) -> pa.Array:
        marker = SPACE_MARKER.encode()
        normalised = [
            self._model.normalize(text).replace(marker, b" ")
            for text in texts.to_pylist()
        ]
        if self._memo is None:
            return self._count_each([text.decode() for text in normalised])
        counts, offsets = self._memo.look_up(pa.array(normalised, pa.binary()))
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    def _count_each(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._counter.count, texts), pa.int64())
