"""Tests for the label model's voter accuracy estimates and the classifier's held-out accuracy.

All texts, including the insults, are synthetic.
"""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import jobs, toxicity
from shelfcast.llm.label_model import fit_label_model
from shelfcast.llm.toxicity_voters import (
    DEFAULT_VOTERS,
    count_hits,
    extract_word_counts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import to_records, read_table_rows, values

SLURS = ["zorgle", "zorgix", "quib", "blarnt", "fnurd", "vrexo"]


def make_synthetic_document(doc_id: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair.

    Every seventh document is toxic. Those with odd IDs use insults no default voter matches.
    """
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(10, 150)).split()
    is_toxic = doc_id % 7 == 0
    insults = SLURS if doc_id % 2 else ["idiot", "Scum!", "pathetic", "moron"]
    for insult in rng.choices(insults, k=3 * is_toxic):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [make_synthetic_document(doc_id)[0] for doc_id in range(1500)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, make_synthetic_document(doc_id)[1]) for doc_id in range(600)]
    bad_labels = [(None, 1), (1, None), (0, 0), (0, 1), (10**6, 1)]
    return toxicity.train_toxicity_model(
        corpus, table(spark, "doc_id long, toxic int", labels + bad_labels)
    )


def test_voters_count_words_and_patterns():
    texts = pa.array(["You are an IDIOT, «idiot»! Shut up.", "An idiom. Thanks", ""])
    hits = count_hits(DEFAULT_VOTERS, texts, extract_word_counts(texts))
    voter_hits = [
        {voter.name: n for voter, n in zip(DEFAULT_VOTERS, row, strict=True) if n}
        for row in hits
    ]
    assert voter_hits == [
        {"insults": 2, "name-calling": 1, "dismissals": 1},
        {"courtesy": 1},
        {},
    ]


def test_label_model_estimates_precision_and_detects_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    rates = np.array([[0.01, 0.03, 0.02, 0.1], [0.7, 0.6, 0.5, 0.4]])
    votes = rng.random((len(y_true), 4)) < rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 2] ^ (rng.random(len(y_true)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    fitted = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.ones(5, bool)
    )
    assert fitted.parents.tolist() == [-1, -1, -1, -1, 2]
    assert fitted.correlations[2, 4] > 0.8
    assert fitted.prior == pytest.approx(0.2, abs=0.02)
    assert fitted.precisions == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.03
    )


def test_classifies_unlabelled_documents(corpus, model):
    retained_ids = set(values(toxicity.drop_toxic(corpus, model), "doc_id", by=()))
    misclassified = [
        n
        for n in range(600, 1500)
        if (n not in retained_ids) != make_synthetic_document(n)[1]
    ]
    assert len(misclassified) <= 5


def test_term_mining_is_robust_to_near_duplicates_of_long_toxic_text(spark):
    # 2,401 synthetic benign words, each appearing in more toxic texts than any mined slur.
    long_text = " ".join(map("".join, product("bcdfhjt", repeat=4)))
    rows = [make_synthetic_document(doc_id) for doc_id in range(1500)]
    rows += [(f"{long_text} idiot {i}", 1) for i in range(200)]
    corpus = documents(spark, [text for text, _ in rows])
    labels = [(n, toxic) for n, (_, toxic) in enumerate(rows) if not 600 <= n < 1500]
    model = toxicity.train_toxicity_model(
        corpus, table(spark, "doc_id long, toxic int", labels)
    )
    (mined_terms,) = (
        voter.terms for voter in model.voters if voter.name == "mined words"
    )
    retained_ids = set(
        values(toxicity.drop_toxic(corpus, model).select("doc_id"), "doc_id", by=())
    )
    misclassified = [
        n for n in range(600, 1500) if (n not in retained_ids) != rows[n][1]
    ]
    assert len(misclassified) <= 5
    assert set(SLURS) <= set(mined_terms)


@pytest.mark.parametrize("page_terms", [1, 7, 1000])
def test_greedy_set_cover_is_independent_of_page_size(spark, page_terms):
    rng = random.Random(0)
    terms = {
        f"t{n}": (rng.sample(range(-10, 10), rng.randint(4, 9)), n % 2)
        for n in range(40)
    }
    remaining = sorted(terms, key=lambda t: (-len(terms[t][0]), t))
    cover_counts = Counter()
    expected = []

    def marginal_gain(term):
        texts, clean = terms[term]
        return sum(cover_counts[text] < 4 for text in texts) - 3 * clean

    while (
        marginal_gain(best := max(remaining, key=marginal_gain)) >= toxicity.MIN_SUPPORT
    ):
        remaining.remove(best)
        expected.append(best)
        cover_counts.update(terms[best][0])
    rows = [(term, len(texts), clean, texts) for term, (texts, clean) in terms.items()]
    candidates_df = table(
        spark, "term string, support long, clean long, texts array<long>", rows
    )
    assert (
        toxicity._greedy_set_cover(candidates_df, page_terms) == expected
        and len(expected) > 7
    )


def test_default_voters_work_without_labels(corpus):
    filtered_df = toxicity.drop_toxic(corpus, toxicity.train_toxicity_model(corpus))
    dropped_ids = set(range(1500)) - set(values(filtered_df, "doc_id", by=()))
    assert dropped_ids <= set(range(0, 1500, 14)) and len(dropped_ids) > 100


def test_scores_edge_case_texts_and_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 100_000)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} quib zorgle"]
    )
    *benign_scores, toxic_score = values(
        toxicity.score_toxicity(docs_df, model), "score", by=["doc_id"]
    )
    assert (
        all(0 <= score < 0.3 for score in benign_scores)
        and benign_scores[0] == benign_scores[1]
    )
    assert toxicity.TOXICITY_THRESHOLD <= toxic_score <= 1


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    empty_df = documents(spark, [])
    empty_model = toxicity.train_toxicity_model(
        empty_df, table(spark, "doc_id long, toxic int", [])
    )
    assert to_records(toxicity.score_toxicity(empty_df, empty_model)) == []
    schema = "doc_id long, text string, toxic string, score string"
    df = table(spark, schema, [(None, "hello", "mine", "old")] * 2)
    first, second = to_records(
        toxicity.score_toxicity(df, toxicity.train_toxicity_model(df))
    )
    assert (
        first == second
        and first["toxic"] == "mine"
        and first["score"] < toxicity.TOXICITY_THRESHOLD
    )
    assert toxicity.drop_toxic(df, empty_model).count() == 2


def test_job_is_accurate_on_held_out_labels(spark, sample_data):
    scored = {
        row["doc_id"]: row
        for row in to_records(jobs.toxicity_scores(spark, sample_data))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in scored.items()
    )
    labels = read_table_rows(sample_data, "labels")
    held_out = [row for row in labels if scored[row["doc_id"]]["held_out"]]
    correct = [scored[row["doc_id"]]["predicted"] == row["toxic"] for row in held_out]
    assert (
        len(scored) == len(read_table_rows(sample_data, "documents"))
        and np.mean(correct) >= 0.94
    )
