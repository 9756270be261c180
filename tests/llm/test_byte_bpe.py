"""Test that byte-level BPE encoding matches tiktoken and that decoding restores the input."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import byte_bpe, jobs
from shelfcast.llm.runtime import read_tokenizer_file
from shelfcast.llm.word_memo import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import to_records, read_table_rows, values


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.parse_ranks(read_tokenizer_file(byte_bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.ByteBpeEncoder(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("aab e's1 .\n\t\u00a0é漢", max_size=40), max_size=5))
def test_encode_matches_tiktoken(encoder, expected_ids, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [expected_ids(text) for text in texts]


def test_encode_handles_rank_ties_and_long_pieces(encoder, expected_ids):
    letters = "".join(random.Random(1).choices("etaoinshr", k=30_000))
    texts = ["a" * length for length in (2, 3, 5, 7, 300, 4096, 4097, 20_001)]
    texts += ["-" * 5000, " " * 5000 + "x", letters[:3000], letters]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_piece_in_vocabulary_skips_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    actual = byte_bpe.ByteBpeEncoder(ranks).encode(pa.array(["abc", "abcd"]))
    assert actual.to_pylist() == [[256], [97, 98, 99, 100]]


def test_word_cache_resets_when_full():
    cache = WordCache(lambda words: pa.array(map(len, words), pa.int64()), max_bytes=10)
    for _ in range(3):
        lengths, offsets = cache.look_up(pa.array(["to be  or", None, "be"]))
        assert (lengths.to_pylist(), offsets.tolist()) == ([2, 3, 4, 2], [0, 3, 3, 4])


def test_round_trip_preserves_edge_case_and_long_texts(spark, expected_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 900_000)]
    decoded_df = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, texts)))
    expected = [(expected_ids(text), (text or "").encode()) for text in texts]
    assert values(decoded_df, "token_ids", "decoded", by=["doc_id"]) == expected


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = table(
        spark, "doc_id long, text string, token_ids string", [(None, "hi", "old")] * 2
    )
    expected = {"doc_id": None, "text": "hi", "token_ids": [5303]}
    assert to_records(byte_bpe.encode_texts(df)) == [expected] * 2
    assert (
        to_records(byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, []))))
        == []
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[5303], None, [5303, 50_256], [-1], [None], [2**31 - 1]]
    df = table(spark, "n long, token_ids array<int>", enumerate(id_lists))
    actual = values(byte_bpe.decode_ids(df), "decoded", by=["n"])
    assert actual == [b"hi", b"", None, None, None, None]


def test_job_hashes_every_document_and_encodes_once(spark, small_data, expected_ids):
    expected = []
    for row in read_table_rows(small_data, "documents"):
        ids = expected_ids(row["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        expected.append(
            (len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads))
        )
    result_df = jobs.bpe_round_trip(spark, small_data)
    assert (
        values(result_df, "n_tokens", "ids_sha256", "decoded_sha256", by=["doc_id"])
        == expected
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == plan.count("apply(") == 1
        and "Exchange" not in plan
    )
