"""Lexicon and regex voters (labelling functions) for toxicity. Each one fires or abstains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthbook.llm.arrays import unique_counts, find_in_sorted
from hearthbook.llm.words import TokenizedTexts

TOXIC, CLEAN = 1, 0

_STEM_LENGTHS = (4, 5, 6, 7)
_FILTER_SIZE = 2**18


class Terms:
    """Hashed words and stems for a batch of texts. Stems let a lexicon match word variants."""

    def __init__(self, texts: Sequence[str]):
        words = TokenizedTexts(texts)
        text_indices = words.owners()
        stems = [words.stems(length) for length in _STEM_LENGTHS]
        self.texts = pa.array(texts, pa.large_string())
        self.n_words = words.counts
        self.hashes = np.concatenate(
            [words.hashes, *(hashes for _, hashes in stems)]
        ).view(np.int64)
        self.owners = np.concatenate(
            [text_indices, *(text_indices[positions] for positions, _ in stems)]
        )
        self._words = np.concatenate(
            [np.arange(len(text_indices)), *(positions for positions, _ in stems)]
        )
        self._slots = self.hashes & (_FILTER_SIZE - 1)

    def find(self, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's index in ``hashes`` and in ``lexicon``, which must be sorted."""
        prefilter = np.zeros(_FILTER_SIZE, bool)
        prefilter[lexicon & (_FILTER_SIZE - 1)] = True
        candidates = np.flatnonzero(prefilter[self._slots])
        matches, lexicon_indices = find_in_sorted(self.hashes[candidates], lexicon)
        return candidates[matches], lexicon_indices

    def hits(self, lexicon: np.ndarray) -> np.ndarray:
        """Count the words in each text that match the lexicon, either in full or by stem."""
        word_indices = unique_counts(self._words[self.find(lexicon)[0]])[0]
        return np.bincount(self.owners[word_indices], minlength=len(self.n_words))


@dataclass(frozen=True, eq=False)
class LexiconVoter:
    """Fires if ``terms`` matches at least ``min_hits`` words and ``min_share`` of all words."""

    name: str
    terms: np.ndarray
    min_hits: int = 1
    min_share: float = 0.001
    says: int = TOXIC

    @classmethod
    def of(cls, name: str, words: str, **kwargs) -> LexiconVoter:
        """Create a voter that matches the given words case-insensitively."""
        return cls(
            name, np.unique(TokenizedTexts([words]).hashes.view(np.int64)), **kwargs
        )

    def fires(self, terms: Terms) -> np.ndarray:
        """Return a boolean mask of the texts this voter fires on."""
        return terms.hits(self.terms) >= np.maximum(
            self.min_hits, self.min_share * terms.n_words
        )


@dataclass(frozen=True, eq=False)
class ScarcityVoter:
    """Fires if the fraction of a text's words that match ``terms`` is at most ``max_share``."""

    name: str
    terms: np.ndarray
    max_share: float = 0.004
    says: int = CLEAN

    def fires(self, terms: Terms) -> np.ndarray:
        """Return a boolean mask of the texts this voter fires on."""
        return terms.hits(self.terms) <= self.max_share * terms.n_words


@dataclass(frozen=True)
class PatternVoter:
    """Fires if a text contains a match for the RE2 ``pattern``. Matching takes linear time."""

    name: str
    pattern: str
    says: int = TOXIC

    def fires(self, terms: Terms) -> np.ndarray:
        """Return a boolean mask of the texts this voter fires on."""
        return pc.match_substring_regex(terms.texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | ScarcityVoter | PatternVoter

# Common abusive terms in English, by category.
STUPIDITY_TERMS = "brainless cretin dimwit dumb fool halfwit idiot idiotic idiots imbecile moron morons stupid"
CONTEMPT_TERMS = (
    "clown clowns coward creep freak jerk loser losers pathetic useless worthless"
)
DISGUST_TERMS = (
    "disgusting filth filthy garbage repulsive revolting scum scumbag trash vermin vile"
)
PROFANITY_TERMS = (
    "asshole bastard bitch bullshit dickhead fuck fucker fucking prick shit"
)

ENGLISH_VOTERS: tuple[Voter, ...] = (
    LexiconVoter.of("stupidity", STUPIDITY_TERMS),
    LexiconVoter.of("contempt", CONTEMPT_TERMS),
    LexiconVoter.of("disgust", DISGUST_TERMS),
    LexiconVoter.of("profanity", PROFANITY_TERMS),
    PatternVoter(
        "name_calling",
        r"(?i)\byou(?:'re| are)?(?: (?:such|just|an?|so))* (?:%s)\b"
        % "|".join(f"{STUPIDITY_TERMS} {CONTEMPT_TERMS} {DISGUST_TERMS}".split()),
    ),
    PatternVoter(
        "hostility",
        r"(?i)\b(?:(?:kill|hurt|destroy) you(?:rself)?|shut up|go to hell|drop dead|hate you)\b",
    ),
    PatternVoter(
        "masked_swearing", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole)"
    ),
    PatternVoter("shouting", r"\b[A-Z]{3,}!* [A-Z]{3,}!* [A-Z]{3,}!{2,}"),
)
