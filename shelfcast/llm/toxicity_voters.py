"""Lexicon and regex voters (labelling functions) for toxicity. Each is noisy on its own."""

import string
from collections.abc import Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.columnar import (
    changes,
    flatten_binary,
    flatten_lists,
    offsets_to_row_indices,
    to_binary_array,
)

WHOLE_WORD = 0

_TYPOGRAPHIC_MARKS = "¡¿«»‹›‘’‚“”„…–—·•"


class LexiconVoter(NamedTuple):
    """Matches words, or their `stem`-length prefixes, in `terms`, ignoring `tolerated` matches."""

    name: str
    terms: Sequence[str]
    stem: int = WHOLE_WORD
    tolerated: int = 0
    says_toxic: bool = True


class RegexVoter(NamedTuple):
    """Matches an RE2 regular expression against the text."""

    name: str
    expression: str
    says_toxic: bool = True


Voter = LexiconVoter | RegexVoter

# Common abusive language in English, German, French and Spanish, plus two non-toxic signals.
DEFAULT_VOTERS = (
    LexiconVoter(
        "insults",
        "bastard clown cretin dimwit dumbass fool idiot idiots imbecile jackass jerk loser losers "
        "moron morons".split(),
    ),
    LexiconVoter(
        "contempt",
        "brainless despicable disgusting dumb idiotic pathetic repulsive stupid vile "
        "worthless".split(),
    ),
    LexiconVoter(
        "dehumanising",
        "filth garbage parasites scum scumbag subhuman trash vermin".split(),
    ),
    LexiconVoter(
        "profanity",
        "asshole bitch bullshit fuck fucked fucker fucking shit shitty".split(),
    ),
    LexiconVoter(
        "insults in other languages",
        "abschaum arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud "
        "cabrón estúpido gilipollas idiota imbécil".split(),
    ),
    RegexVoter(
        "name-calling",
        r"(?i)\byou('re| are)?( such)?( an?)? (idiot|moron|loser|stupid|fool)",
    ),
    RegexVoter(
        "threats",
        r"(?i)\b(i|we)('ll| will| am going to| are going to) (kill|hurt|beat) you",
    ),
    RegexVoter(
        "death wishes",
        r"(?i)\b(kill yourself|go die|drop dead|go to hell|should be shot)\b",
    ),
    RegexVoter(
        "dismissals",
        r"(?i)\b(shut up|shut your mouth|get lost|nobody likes you|screw you)\b",
    ),
    RegexVoter(
        "masked swearing", r"(?i)\b(f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)"
    ),
    RegexVoter("shouting", r"\b([A-Z]{3,} ){2}[A-Z]{3,}!"),
    LexiconVoter(
        "courtesy",
        "appreciate grateful kindly sincerely thanks".split(),
        says_toxic=False,
    ),
    RegexVoter(
        "formal notices",
        r"(?i)all rights reserved|licensed under|et al\.",
        says_toxic=False,
    ),
)


class WordCounts(NamedTuple):
    """Sparse (`row`, `word`, `times`) counts over the lower-cased vocabulary in `distinct`."""

    distinct: pa.Array
    row: np.ndarray
    word: np.ndarray
    times: np.ndarray

    def terms(self, stem_length: int) -> pa.Array:
        """Return the distinct words, truncated to `stem_length` characters if it is non-zero."""
        return (
            pc.utf8_slice_codeunits(self.distinct, 0, stem_length)
            if stem_length
            else self.distinct
        )

    def buckets(self, num_buckets: int) -> np.ndarray:
        """Return the word's hash bucket for each (row, word) pair."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return (np.fromiter(map(crc32, word_bytes), np.int64) % num_buckets).astype(
            np.int32
        )[self.word]


def extract_word_counts(texts: pa.Array) -> WordCounts:
    """Split full texts on whitespace and punctuation, and count the words in each."""
    data, offsets = flatten_binary(pc.utf8_lower(texts))
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[list(string.punctuation.encode())] = ord(" ")
    cleaned = to_binary_array(translation_table[data], offsets).view(pa.string())
    words, offsets = flatten_lists(pc.utf8_split_whitespace(cleaned))
    encoded = words.dictionary_encode()
    pairs = np.sort(offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy())
    run_starts = np.flatnonzero(changes(pairs))
    row_ids, word_ids = np.divmod(pairs[run_starts], 2**32)
    counts = np.diff(run_starts, append=len(pairs))
    return WordCounts(
        pc.utf8_trim(encoded.dictionary, _TYPOGRAPHIC_MARKS), row_ids, word_ids, counts
    )


def count_hits(
    voters: Sequence[Voter], texts: pa.Array, words: WordCounts
) -> np.ndarray:
    """Return a matrix of hit counts with one row per text and one column per voter."""
    hits = np.zeros((len(texts), len(voters)))
    for column, voter in enumerate(voters):
        if isinstance(voter, RegexVoter):
            hits[:, column] = pc.count_substring_regex(
                texts, voter.expression
            ).to_numpy()
        else:
            in_lexicon = pc.is_in(
                words.terms(voter.stem), pa.array(voter.terms, pa.string())
            )
            is_hit = in_lexicon.to_numpy(zero_copy_only=False)[words.word]
            match_counts = np.bincount(
                words.row[is_hit], words.times[is_hit], len(texts)
            )
            hits[:, column] = np.maximum(match_counts - voter.tolerated, 0)
    return hits
