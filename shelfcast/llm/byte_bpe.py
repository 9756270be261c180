"""Byte-level BPE encoding and decoding, using the merge ranks in a `.tiktoken` file.

Both directions are column transformations, so they need no shuffle and support streaming.
"""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.columnar import (
    flatten_binary,
    flatten_lists,
    apply_in_chunks,
    concat_adjacent_lists,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.pair_merging import PairMerger
from shelfcast.llm.runtime import (
    cache_per_worker,
    portion_udf,
    read_tokenizer_file,
    utf8_bytes,
)
from shelfcast.llm.word_memo import WordCache

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used to build the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_texts(
    documents: DataFrame,
    ranks_file: str = RANKS_FILE,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Encode each full text into token ids in `ids_col`, replacing that column if it exists.

    All rows, including duplicates, and all other columns are preserved. A null or empty text
    yields an empty list. Special tokens are not recognised and are encoded as ordinary text.
    Among pairs of equal rank, the leftmost merges first. Invalid UTF-8 is treated as U+FFFD.
    """
    content = read_tokenizer_file(ranks_file)
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: ByteBpeEncoder(parse_ranks(content))
    )
    encode_udf = portion_udf(lambda texts: get_encoder().encode(texts), "array<int>")
    return documents.withColumn(ids_col, encode_udf(utf8_bytes(text_col)))


def decode_ids(
    df: DataFrame,
    ranks_file: str = RANKS_FILE,
    ids_col: str = "token_ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into the binary column `decoded_col`.

    A null or empty list decodes to empty bytes. A list containing a null or an out-of-vocabulary
    id decodes to null. Rows and other columns are preserved as in `encode_texts`.
    """
    content = read_tokenizer_file(ranks_file)
    get_decode_table = cache_per_worker(
        df.sparkSession, lambda: _build_decode_table(parse_ranks(content))
    )
    decode_udf = portion_udf(
        lambda id_lists: _decode_id_lists(id_lists, get_decode_table()), "binary"
    )
    return df.withColumn(decoded_col, decode_udf(ids_col))


def encode_and_decode(
    documents: DataFrame, ranks_file: str = RANKS_FILE, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, so token files can be verified as lossless when written.

    Adds `id_bytes`, the ids as the little-endian unsigned 32-bit integers that trainers load, and
    `decoded`, the decoded bytes. Texts, rows and columns are handled as in `encode_texts`.
    """
    content = read_tokenizer_file(ranks_file)
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: ByteBpeEncoder(parse_ranks(content))
    )

    def run_round_trip(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        values, offsets = flatten_lists(ids)
        id_bytes = to_binary_array(
            values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
        )
        decoded = _decode_id_lists(ids, get_encoder().spellings)
        return pa.StructArray.from_arrays([id_bytes, decoded], ["id_bytes", "decoded"])

    result_struct = portion_udf(run_round_trip, "id_bytes binary, decoded binary")(
        utf8_bytes(text_col)
    )
    fields = {name: col("decoded")[name] for name in ("id_bytes", "decoded")}
    return documents.withColumn("decoded", result_struct).withColumns(fields)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse lines of `<base64 token> <rank>` into a mapping from token to rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpeEncoder:
    """Encodes Arrow arrays of texts within a task."""

    def __init__(self, ranks: dict[bytes, int]):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.spellings = _build_decode_table(ranks)
        self._merger = PairMerger(ranks)
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        return apply_in_chunks(
            lambda chunk: concat_adjacent_lists(*self._memo.look_up(chunk)), texts
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        pieces, piece_counts = [], []
        for matches in map(self._split, words):
            pieces += matches
            piece_counts.append(len(matches))
        return concat_adjacent_lists(
            self._encode_pieces(pa.array(pieces, pa.binary())),
            lengths_to_offsets(piece_counts),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces. An exact vocabulary match is used even if no merges would produce it."""
        exact_match_ids = pc.index_in(pieces, self.spellings)
        is_token = exact_match_ids.is_valid()
        merged_ids = to_list_array(
            *self._merger.merge(*flatten_binary(pc.if_else(is_token, b"", pieces)))
        )
        return pc.if_else(
            is_token,
            to_list_array(exact_match_ids, np.arange(len(exact_match_ids) + 1)),
            merged_ids,
        )


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Return the tokens indexed by id, followed by a null sentinel for unknown ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
        pa.binary(),
    )


def _decode_id_lists(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(id_lists)
    ids = values.fill_null(-1).to_numpy()
    unknown_index = len(decode_table) - 1
    tokens = decode_table.take(
        np.where((ids < 0) | (ids > unknown_index), unknown_index, ids)
    )
    data, token_offsets = flatten_binary(tokens)
    decoded = to_binary_array(data, token_offsets[offsets])
    if not tokens.null_count:
        return decoded
    unknown_counts = np.diff(
        lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[offsets]
    )
    return pc.if_else(unknown_counts == 0, decoded, None)
