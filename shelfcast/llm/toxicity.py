"""Score documents for toxicity using weak supervision.

1. Lexicons are mined from the labelled documents, if any, and added to the default voters.
2. The voters run on every document. Only aggregated vote pattern counts reach the driver.
3. A generative label model estimates voter accuracies and correlations from those counts.
4. A linear classifier is trained on the label model's posteriors, with voter hit counts and a
   hashed bag of words as features, so that it generalises to vocabulary outside the lexicons.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from shelfcast.llm.columnar import (
    changes,
    flatten_lists,
    offsets_to_row_indices,
    to_list_array,
)
from shelfcast.llm.label_model import LabelModel, fit_label_model, fit_logistic, sigmoid
from shelfcast.llm.runtime import cache_per_worker, portion_udf, stage_to_parquet
from shelfcast.llm.toxicity_voters import (
    DEFAULT_VOTERS,
    WHOLE_WORD,
    LexiconVoter,
    Voter,
    count_hits,
    extract_word_counts,
)

TOXICITY_THRESHOLD = 0.7
MAX_LABELLED_ROWS = 10_000
MAX_TRAINING_BYTES = 32 * 2**20
NUM_HASH_BUCKETS = 2**18
# A vote pattern is a 64-bit mask. Real corpora have a few hundred patterns, well below the limit.
MOST_VOTERS, MOST_PATTERNS = 63, 2**17

# A mined term is a word or stem found in enough labelled toxic documents and few clean ones.
MINED_STEM_LENGTHS = (WHOLE_WORD, 4, 5, 6, 7)
MIN_SUPPORT = 4
MIN_PRECISION = 0.8

# Page size for fetching candidate terms. It bounds memory and does not affect the selection.
_TERMS_PER_PAGE = 2000
# A toxic text is covered once it contains this many of the selected terms.
_COVER_DEPTH = 4
_CONSTANT_PENALTY = 0.03
_HIT_PENALTY = 0.3
_WORD_PENALTY = 1.0

# Words and stems use dozens of times the memory of their source text, so keep the chunks small.
_chunked_text_udf = partial(portion_udf, budget=2**19)


class ToxicityModel(NamedTuple):
    """The voters, their fitted label model and the classifier's `weights`."""

    voters: Sequence[Voter]
    label_model: LabelModel
    weights: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    training_bytes: int = MAX_TRAINING_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on a corpus and optional labels (`doc_id`, `toxic` as 0 or 1).

    The label model is fitted on the votes for every document. At most `max_labelled_rows` labels
    are used, and the classifier is fitted on about `training_bytes` of distinct full texts; both
    are sampled by hash. Null labels, null ids and labels with no matching document are ignored,
    and an id with conflicting labels is treated as toxic. An empty corpus, or one with no toxic
    documents, produces a model that gives every text a low score.
    """
    texts = documents.select(
        col(id_col).alias("doc_id"), _sanitise_text(text_col).alias("text")
    )
    if labels is None:
        texts = texts.withColumn("toxic", lit(None).cast("int"))
    else:
        sampled_labels = broadcast(_sample_labels(labels, texts, max_labelled_rows))
        examples = (
            texts.join(sampled_labels, "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        voters = (
            *voters,
            *_mine_lexicons(stage_to_parquet(examples, "labelled-texts")),
        )
        texts = texts.join(sampled_labels, "doc_id", "left")
    if len(voters) > MOST_VOTERS:
        raise ValueError(
            f"At most {MOST_VOTERS} voters are supported, mined ones included"
        )

    label_model, corpus_bytes = _fit_label_model_on_texts(texts, voters)
    is_sampled = (
        pmod(xxhash64("text"), lit(2**53)) < 2**53 * training_bytes / corpus_bytes
    )
    features = _collect_features(
        voters, texts.filter(is_sampled).select("text").distinct()
    )
    targets = label_model.posterior(features.hits > 0)
    penalties = np.repeat(
        [_CONSTANT_PENALTY, _HIT_PENALTY, _WORD_PENALTY],
        [1, len(voters), NUM_HASH_BUCKETS],
    )
    return ToxicityModel(
        voters,
        label_model,
        fit_logistic(features.scores, features.gradient, targets, penalties),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add `score_col`, the probability that each full text is toxic.

    The score depends only on the text, so identical texts score the same. A null text is treated
    as empty and scores like a text with no matching features. All rows and other columns are
    preserved. An existing `score_col` is overwritten.
    """
    return documents.withColumn(
        score_col, _build_score_column(documents, model, text_col)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, without adding columns."""
    return documents.filter(_build_score_column(documents, model, text_col) < threshold)


class _SparseFeatures:
    """A sparse feature matrix with an intercept, log hit counts and a hashed bag of words."""

    def __init__(self, hits: np.ndarray, row: np.ndarray, bucket: np.ndarray):
        self.hits = hits
        self._row = row
        self._bucket = bucket
        self._dense = np.column_stack([np.ones(len(hits)), np.log1p(hits)])
        self._scale = np.bincount(row, minlength=len(hits)).clip(1) ** -0.5

    def scores(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, word_weights = np.split(weights, [self._dense.shape[1]])
        word_scores = np.bincount(self._row, word_weights[self._bucket], len(self.hits))
        return self._dense @ dense_weights + self._scale * word_scores

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        word_grad = np.bincount(
            self._bucket, (self._scale * residuals)[self._row], NUM_HASH_BUCKETS
        )
        return np.concatenate([residuals @ self._dense, word_grad])


def _sanitise_text(text_col: str) -> Column:
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def _build_score_column(
    documents: DataFrame, model: ToxicityModel, text_col: str
) -> Column:
    voters, weights = model.voters, model.weights
    get_weights = cache_per_worker(documents.sparkSession, lambda: weights)

    def score_chunk(texts: pa.Array) -> pa.Array:
        words = extract_word_counts(texts)
        features = _SparseFeatures(
            count_hits(voters, texts, words), words.row, words.buckets(NUM_HASH_BUCKETS)
        )
        return pa.array(sigmoid(features.scores(get_weights())))

    return _chunked_text_udf(score_chunk, "double")(_sanitise_text(text_col))


def _sample_labels(labels: DataFrame, texts: DataFrame, max_rows: int) -> DataFrame:
    valid = labels.select("doc_id", col("toxic").cast("int")).filter("toxic IN (0, 1)")
    deduplicated = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched = deduplicated.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return stage_to_parquet(
        matched.orderBy(xxhash64("doc_id")).limit(max_rows), "labels"
    )


def _mine_lexicons(examples: DataFrame) -> list[LexiconVoter]:
    """Mine a lexicon that covers the toxic examples for each stem length.

    Every term that meets the minimum support and precision is a candidate.
    """

    def extract_terms(texts: pa.Array) -> pa.Array:
        words = extract_word_counts(texts)
        row_arrays, term_arrays = [], []
        for stem_length in MINED_STEM_LENGTHS:
            encoded = words.terms(stem_length).dictionary_encode()
            pairs = np.sort(words.row << 32 | encoded.indices.to_numpy()[words.word])
            row_ids, term_ids = np.divmod(pairs[changes(pairs)], 2**32)
            fields = [
                np.full(len(row_ids), stem_length, np.int32),
                encoded.dictionary.take(term_ids),
            ]
            row_arrays.append(row_ids)
            term_arrays.append(pa.StructArray.from_arrays(fields, ["stem", "term"]))
        order = np.argsort(row_ids := np.concatenate(row_arrays), kind="stable")
        offsets = np.searchsorted(row_ids[order], np.arange(len(texts) + 1))
        return to_list_array(pa.concat_arrays(term_arrays).take(order), offsets)

    terms_udf = _chunked_text_udf(
        extract_terms, "array<struct<stem: int, term: string>>"
    )
    terms = examples.withColumns(
        {"text_hash": xxhash64("text"), "terms": terms_udf("text")}
    )
    terms = terms.select("text_hash", "toxic", inline("terms")).filter("term != ''")
    term_stats = terms.groupBy("stem", "term").agg(
        F.sum("toxic").alias("support"),
        avg("toxic").alias("precision"),
        count_if(col("toxic") == 0).alias("clean"),
        collect_list(when(col("toxic") == 1, col("text_hash"))).alias("texts"),
    )
    eligible = term_stats.filter(
        f"support >= {MIN_SUPPORT} AND precision >= {MIN_PRECISION}"
    )
    candidates = stage_to_parquet(eligible, "candidate-terms")
    lexicons = []
    for stem_length in MINED_STEM_LENGTHS:
        if selected := _greedy_set_cover(candidates.filter(col("stem") == stem_length)):
            name = (
                f"mined stems of {stem_length} letters"
                if stem_length
                else "mined words"
            )
            # A single match may be a coincidence, so add a second voter that requires two.
            lexicons += [
                LexiconVoter(name, selected, stem_length),
                LexiconVoter(f"{name}, twice", selected, stem_length, 1),
            ]
    return lexicons


def _greedy_set_cover(
    candidates: DataFrame, page_size: int = _TERMS_PER_PAGE
) -> list[str]:
    """Greedily select terms while they occur in enough toxic texts that are not yet covered.

    This excludes the harmless words of a toxic text that has many near-duplicates.

    Ties are broken by higher support, then by term order. Gains never increase, so the best term
    in a page is the global best until it ranks below the page's original last entry. A new page is
    fetched at that point.
    """
    selected, cover_counts = [], Counter()
    while page := _top_terms_by_gain(candidates, selected, cover_counts, page_size):
        page = page.sort_by([("support", "descending"), ("term", "ascending")])
        hashes, offsets = flatten_lists(page["texts"].combine_chunks())
        encoded, gains = hashes.dictionary_encode(), page["gain"].to_numpy().copy()
        text_hashes = encoded.dictionary.to_numpy()
        has_term = np.zeros((len(text_hashes), len(page)), bool)
        has_term[encoded.indices.to_numpy(), offsets_to_row_indices(offsets)] = True
        coverage = np.array(
            [cover_counts[text_hash] for text_hash in text_hashes.tolist()]
        )
        page_cutoff = min((gain, -index) for index, gain in enumerate(gains))
        is_last_page = len(page) < page_size
        while gains[best := int(gains.argmax())] >= MIN_SUPPORT:
            if not is_last_page and (gains[best], -best) < page_cutoff:
                break
            selected.append(page["term"][best].as_py())
            cover_counts.update(text_hashes[has_term[:, best]].tolist())
            coverage += has_term[:, best]
            gains -= has_term[has_term[:, best] & (coverage == _COVER_DEPTH)].sum(
                axis=0
            )
            gains[best] = 0
        if is_last_page:
            break
    return selected


def _top_terms_by_gain(
    candidates: DataFrame, selected: list[str], cover_counts: Counter, limit: int
) -> pa.Table:
    """Return the top `limit` unselected terms by `gain`, with their uncovered toxic `texts`."""
    remaining = candidates.filter(~col("term").isin(selected))
    if covered_sql := ", ".join(
        f"{text_hash}L"
        for text_hash, count in cover_counts.items()
        if count >= _COVER_DEPTH
    ):
        remaining = remaining.withColumn(
            "texts", expr(f"filter(texts, it -> it NOT IN ({covered_sql}))")
        )
    # Penalise false positives: one clean text with the term offsets several toxic ones.
    remaining = remaining.withColumn("gain", size("texts") - 3 * col("clean"))
    ranked = remaining.filter(f"gain >= {MIN_SUPPORT}").orderBy(
        desc("gain"), desc("support"), "term"
    )
    return ranked.select("term", "support", "gain", "texts").limit(limit).toArrow()


def _fit_label_model_on_texts(
    texts: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, int]:
    """Fit the label model on the votes for all texts. Also return the corpus size in bytes."""
    voter_bits = 1 << np.arange(len(voters))

    def encode_vote_patterns(chunk: pa.Array) -> pa.Array:
        return pa.array(
            (count_hits(voters, chunk, extract_word_counts(chunk)) > 0) @ voter_bits
        )

    pattern_udf = _chunked_text_udf(encode_vote_patterns, "long")
    votes = texts.withColumns(
        {"pattern": pattern_udf("text"), "size": octet_length("text")}
    )
    patterns = votes.groupBy("pattern", "toxic").agg(F.count("*"), F.sum("size"))
    patterns = patterns.limit(MOST_PATTERNS + 1).toArrow()
    if len(patterns) > MOST_PATTERNS:
        raise ValueError(
            f"The voters fire in more than {MOST_PATTERNS} combinations; use fewer"
        )
    patterns = patterns.sort_by([("pattern", "ascending"), ("toxic", "ascending")])
    bitmasks, labels, counts, sizes = (column.to_numpy() for column in patterns.columns)
    votes_toxic = np.array([voter.says_toxic for voter in voters])
    model = fit_label_model(
        bitmasks[:, None] & voter_bits > 0, counts, labels.astype(float), votes_toxic
    )
    return model, int(sizes.sum() + counts.sum()) + 1


def _collect_features(voters: Sequence[Voter], sample: DataFrame) -> _SparseFeatures:
    """Collect a bounded sample's features, appending an empty text to guarantee at least one row."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = extract_word_counts(texts)
        row_bounds = np.arange(len(texts) + 1)
        hits = to_list_array(
            count_hits(voters, texts, words).ravel(), len(voters) * row_bounds
        )
        buckets = to_list_array(
            words.buckets(NUM_HASH_BUCKETS), np.searchsorted(words.row, row_bounds)
        )
        return pa.StructArray.from_arrays([hits, buckets], ["hits", "buckets"])

    features_udf = _chunked_text_udf(
        extract_features, "hits array<double>, buckets array<int>"
    )
    features = sample.select(
        xxhash64("text").alias("order"), features_udf("text").alias("features")
    )
    features = features.toArrow().sort_by("order")["features"]
    features = pa.concat_arrays(
        [*features.chunks, extract_features(pa.array([""])).cast(features.type)]
    )
    buckets, offsets = flatten_lists(features.field("buckets"))
    hits = features.field("hits").flatten().to_numpy().reshape(-1, len(voters))
    return _SparseFeatures(
        hits, offsets_to_row_indices(offsets), buckets.to_numpy().astype(np.intp)
    )
