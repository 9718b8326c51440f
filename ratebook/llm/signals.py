"""Text quality signals for any language with space-delimited words."""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from ratebook.llm.words import WordBatch, mark_group_starts, rolling_hashes

# Each of these signals is the fraction of a text's words that match the pattern.
_WORD_PATTERNS = {
    "plain_words": r"^[\pP]?[\pL\pM]+(['’-][\pL\pM]+)*[\pP]?$",
    "lower_words": r"^\pP?[\p{Ll}\p{Lo}]",
    "symbol_words": r"[#$%&*|~^{}<>=\\]|[!?]{2}",
    "short_words": r"^[\p{Ll}\p{Lo}]{1,3}$",
    "sentence_ends": r"[\pL\pM\pN][.!?。]['\")”’]?$",
}

# Each of these signals is the fraction of word n-grams that do not repeat an earlier n-gram.
_NGRAM_LENGTHS = {"fresh_pairs": 2, "fresh_phrases": 4, "fresh_clauses": 8}


class Labeller(NamedTuple):
    """A labelling function that votes +1 at or beyond `good` and -1 at or beyond `bad`.

    It abstains between the two thresholds and on texts with fewer than `min_words` words.
    """

    signal: str
    good: float
    bad: float
    min_words: int = 20

    def vote(self, signals: dict[str, np.ndarray]) -> np.ndarray:
        scaled = (signals[self.signal] - self.bad) / (self.good - self.bad)
        votes = (scaled >= 1).astype(np.int8) - (scaled <= 0)
        return votes * (signals["n_words"] >= self.min_words)


# Heuristics for prose, modelled on the quality filters of Rae et al. (2021).
LABELLERS = (
    Labeller("plain_words", good=0.8, bad=0.6, min_words=8),
    Labeller("lower_words", good=0.7, bad=0.4),
    Labeller("symbol_words", good=0.02, bad=0.15, min_words=8),
    Labeller("short_words", good=0.1, bad=0.03),
    Labeller("sentence_ends", good=0.03, bad=0.002),
    Labeller("commonest_word", good=0.15, bad=0.3),
    Labeller("single_words", good=0.2, bad=0.08),
    Labeller("fresh_pairs", good=0.7, bad=0.4),
    Labeller("fresh_phrases", good=0.8, bad=0.5),
    Labeller("fresh_clauses", good=0.85, bad=0.55),
)


def _value_counts(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and frequency of each distinct (text id, 40-bit value) pair."""
    pairs = np.sort(text_ids << 40 | values.astype(np.int64))
    group_starts = np.flatnonzero(mark_group_starts(pairs))
    return pairs[group_starts] >> 40, np.diff(group_starts, append=len(pairs))


def compute_signals(words: WordBatch) -> dict[str, np.ndarray]:
    """Compute all signals per text. `n_*` signals are counts; the rest are ratios (0 if empty)."""
    n_words, n_texts = words.counts(), words.n_texts
    totals = {}
    for name, pattern in _WORD_PATTERNS.items():
        matches = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(False)
        totals[name] = np.bincount(words.owners, matches[words.codes], n_texts)
    text_ids, frequencies = _value_counts(words.owners, words.codes)
    totals["commonest_word"] = np.zeros(n_texts, np.int64)
    np.maximum.at(totals["commonest_word"], text_ids, frequencies)
    totals["single_words"] = np.bincount(text_ids[frequencies == 1], minlength=n_texts)
    hashes = words.hashes()
    for name, length in _NGRAM_LENGTHS.items():
        starts = words.window_starts(length)
        ngram_text_ids, _ = _value_counts(
            words.owners[starts], rolling_hashes(hashes, length)[starts] >> 24
        )
        totals[name] = np.bincount(ngram_text_ids, minlength=n_texts) + n_words.clip(
            max=length - 1
        )
    ratios = {name: total / n_words.clip(min=1) for name, total in totals.items()}
    return ratios | {
        "n_words": n_words,
        "n_distinct": np.bincount(text_ids, minlength=n_texts),
    }
