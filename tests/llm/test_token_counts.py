"""Test token counts against reference unigram tokenizers."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from shelfcast.llm import jobs
from shelfcast.llm.runtime import read_tokenizer_file
from shelfcast.llm.token_counts import MODEL_FILE, ViterbiCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import to_records, read_table_rows, values

# Appending these protobuf bytes to a SentencePiece model file sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_proto=read_tokenizer_file(MODEL_FILE) + UNIGRAM_MODEL_TYPE_BYTES
    )


@pytest.fixture(scope="module")
def expected_count(model):
    vocab = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(model.get_piece_size())
    ]
    unigram = Unigram(vocab, model.unk_id(), True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


def test_tie_break_prefers_longer_last_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -1.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert ViterbiCounter(scores, byte_fallback=False).count("abcd") == len(
        ["a", "b", "cd"]
    )


def test_unknown_characters_count_per_byte_with_fallback_and_per_run_without():
    assert ViterbiCounter({"a": -1.0}, byte_fallback=True).count("a漢éaz") == 8
    assert ViterbiCounter({"a": -1.0}, byte_fallback=False).count("a漢éaz") == 4


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("abcx", max_size=30),
)
def test_counts_match_huggingface_unigram_with_tied_scores(scores, text):
    unigram = Unigram(
        [("<unk>", -1.0), *((piece, float(score)) for piece, score in scores.items())],
        0,
    )
    assert ViterbiCounter(scores, byte_fallback=False).count(text) == len(
        unigram.tokenize(text)
    )


def test_counts_match_sentencepiece(spark, model):
    texts = [
        "The quick brown fox jumps over the lazy dog.",
        "Unbelievable results, aren't they?",
    ]
    actual = values(count_tokens(documents(spark, texts)), "n_tokens", by=["doc_id"])
    assert actual == [len(ids) for ids in model.encode(texts)]


def test_handles_edge_case_and_long_texts(spark, expected_count):
    texts = [*EDGE_CASE_TEXTS, "a▁b ▁ c", "x" * 50_000, generate_text(1, 100_000)]
    actual = values(count_tokens(documents(spark, texts)), "n_tokens", by=["doc_id"])
    assert actual == [expected_count(text) for text in texts]
    assert actual[:2] == [0, 0]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = table(
        spark, "doc_id long, text string, n_tokens string", [(None, "a", "old")] * 2
    )
    assert (
        to_records(count_tokens(df))
        == [{"doc_id": None, "text": "a", "n_tokens": 1}] * 2
    )
    assert to_records(count_tokens(documents(spark, []))) == []


def test_job_counts_tokens_for_every_document(spark, small_data, expected_count):
    actual = values(
        jobs.unigram_token_counts(spark, small_data), "n_tokens", by=["doc_id"]
    )
    assert actual == [
        expected_count(row["text"]) for row in read_table_rows(small_data, "documents")
    ]
