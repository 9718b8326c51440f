"""Detect short licence notices in text using fuzzy matching.

A notice that allows k errors is split into k + 1 seeds, so at least one seed matches exactly.
A single Aho-Corasick pass finds all seeds. The much slower fuzzy matcher from the `regex` library
runs only around those hits, to compute the edit distance and the exact span.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame

from ratebook.llm.texts import map_text_batches


class Notice(NamedTuple):
    """A phrase that identifies a licence, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_errors: int = 0


KEY_PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Standard wording of common licence notices.
NOTICES = (
    *KEY_PHRASES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache-2.0", "apache license version 2 0", 2),
    Notice("apache-2.0", "licensed under the apache license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by", "licensed under cc by", 1),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("gpl", "general public license", 2),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()

_MATCH = pa.struct(
    {
        "first_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "max_errors": pa.int32(),
        "errors": pa.int32(),
        "score": pa.float64(),
    }
)
_SCAN = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH)})


def _normalize_text(text: str) -> str:
    """Return the text's words with A-Z lowercased and a single space before and after each."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


class _LicenseScanner:
    def __init__(self, notices: Sequence[Notice]):
        self._phrases = {notice: _normalize_text(notice.phrase) for notice in notices}
        entries_by_seed = defaultdict(list)
        for notice, phrase in self._phrases.items():
            n_seeds = notice.max_errors + 1
            boundaries = [len(phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in zip(boundaries, boundaries[1:]):
                entries_by_seed[phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in entries_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def _candidates(self, normalized: str) -> set[tuple[Notice, int]]:
        """Return candidate (notice, leading space offset) pairs from the seed hits."""
        return {
            (notice, start)
            for last_index, entries in self._seeds.iter(normalized)
            for notice, seed_end in entries
            for shift in range(-notice.max_errors, notice.max_errors + 1)
            if 0 <= (start := last_index + 1 - seed_end + shift) < len(normalized)
            and normalized[start] == " "
        }

    def _verified(self, normalized: str) -> Iterator[tuple[int, int, int, Notice]]:
        """Yield (edit distance, leading space offset, trailing space offset, notice) per match."""
        for notice, start in self._candidates(normalized):
            phrase = self._phrases[notice]
            window = normalized[start : start + len(phrase) + notice.max_errors]
            pattern = regex.compile(
                f"(?b)(?:{regex.escape(phrase)}){{e<={notice.max_errors}}}"
            )
            for end in range(len(phrase) - notice.max_errors, len(window) + 1):
                if window[end - 1] == " " and (
                    match := pattern.fullmatch(window[:end])
                ):
                    yield sum(match.fuzzy_counts), start, start + end - 1, notice

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        matches = []
        matched_words = set()
        if verified := sorted(self._verified(normalized)):
            spans = [word.span() for word in _WORD.finditer(text)]
            word_index_by_offset = {
                space.start(): i for i, space in enumerate(re.finditer(" ", normalized))
            }
        for errors, start_offset, end_offset, notice in verified:
            first, end = (
                word_index_by_offset[start_offset],
                word_index_by_offset[end_offset],
            )
            words = {(notice, word) for word in range(first, end)}
            if not errors or matched_words.isdisjoint(words):
                matched_words |= words
                score = 1 - errors / len(self._phrases[notice].strip())
                matches.append(
                    (first, spans[first][0], spans[end - 1][1], *notice, errors, score)
                )
        return normalized.count(" ") - 1, sorted(matches)


def find_license_notices(
    text: Column | str, notices: Sequence[Notice] = NOTICES
) -> Column:
    """Return a struct column with the text's total `n_words` and its `matches` in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z are lowercased. A match
    is a run of whole words within `max_errors` insertions, deletions and substitutions of a phrase.
    All exact matches are reported; a fuzzy match is dropped if it overlaps a better match of the
    same notice. Each match has the fields of its `Notice`, `first_word` (zero-based), `start` and
    `end` (code point offsets in the original text), `errors`, and `score` (1 - errors / phrase
    length). Null and empty texts have no words and no matches.
    """
    if not notices or any(
        len(_normalize_text(n.phrase).strip()) <= 2 * n.max_errors for n in notices
    ):
        raise ValueError(
            "Give at least one notice, each over twice as long as its errors."
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_LicenseScanner(notices).scan, texts.to_pylist()), _SCAN)

    return map_text_batches(text, scan_batch, _SCAN)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` for every row, including duplicates and null ids."""
    scanned = docs.select("doc_id", find_license_notices("text", notices).alias("scan"))
    return scanned.select("doc_id", "scan.*")
