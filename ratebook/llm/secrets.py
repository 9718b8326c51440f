"""Detect credentials in text: literals assigned to sensitive names, and three known patterns."""

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.assignments import parse_assignments
from ratebook.llm.texts import map_texts

# Tie-break order for findings with the same start offset. The first three are regex-based.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

# Sensitivity weights, matched against the snake-case form of a name. The first match applies.
_SENSITIVE_NAMES = (
    (
        re.compile(
            r"_(file|path|dir|name|url|uri|type|length|field|label|prompt|hint|header)$"
        ),
        0.2,
    ),
    (
        re.compile(
            r"pass_?(word|wd|phrase)|secret|credential|(api|access|private)_?key"
        ),
        1.0,
    ),
    (re.compile(r"token(?!i[sz])|(^|_)(pwd|pass|auth|authorization|bearer)($|_)"), 0.9),
    (re.compile(r"(^|_)(key|salt|signature|session|cookie)$"), 0.6),
)
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")
_PLACEHOLDER = re.compile(
    r"^(<.*>|\[.*\]|\$?\{.*\}|\$\w+|%.*[%s]|(process\.env|os|self|this|settings|config)\..*)$"
    r"|change_?me|placeholder|redacted|^your[_-]",
    re.IGNORECASE,
)
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", ".[A-Z]", "[0-9]", r"[^\w\s.-]")
]
_STRONG_ENTROPY_BITS = 40


class Finding(NamedTuple):
    """A possible secret at code points [`start`, `end`), and any `name` it is assigned to."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float


_FINDING = pa.struct(
    zip(
        Finding._fields,
        [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.float64()],
    )
)


def _score_name_sensitivity(name: str) -> float:
    snake_case = _WORD_BREAK.sub("_", name).lower()
    return next(
        (weight for pattern, weight in _SENSITIVE_NAMES if pattern.search(snake_case)),
        0,
    )


def _score_value_entropy(value: str) -> float:
    """Score a value from 0 to 1 by its entropy, down-weighting plain words and sentences."""
    if _PLACEHOLDER.search(value):
        return 0
    bits = sum(count * log2(len(value) / count) for count in Counter(value).values())
    is_mixed = sum(bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES) > 1
    strength = min(
        bits / (_STRONG_ENTROPY_BITS if is_mixed else 3 * _STRONG_ENTROPY_BITS), 1
    )
    return strength if value.count(" ") < 2 else strength / 2


def _find_key_matches(text: str) -> Iterator[Finding]:
    if "=" in text or ":" in text:
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield Finding("assign", *match.span(), match[1], 1.0)
    for kind, pattern in _KEY_PATTERNS.items():
        yield from (
            Finding(kind, *match.span(), None, 1.0) for match in pattern.finditer(text)
        )


def _find_assigned_secrets(text: str, min_score: float) -> list[Finding]:
    """Find literals assigned to sensitive names, keeping the highest-scoring name for each."""
    best_by_span = {}
    for name, constant in parse_assignments(text) if "=" in text or ":" in text else ():
        sensitivity = _score_name_sensitivity(name)
        if (
            sensitivity
            and (score := sensitivity * _score_value_entropy(constant.value))
            >= min_score
        ):
            for span in constant.spans:
                if span not in best_by_span or score > best_by_span[span].score:
                    best_by_span[span] = Finding("literal", *span, name, score)
    return list(best_by_span.values())


def _scan_text(text: str, min_score: float) -> list[Finding]:
    findings = [*_find_key_matches(text), *_find_assigned_secrets(text, min_score)]
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def find_secrets(text: Column | str, min_score: float = 0.5) -> Column:
    """Return an array of every `Finding` in the text, sorted by start and then by `KINDS` order.

    A `literal` scores its value's entropy score times the sensitivity of the name it is assigned
    to, directly or through other names and concatenation. Regex matches always score 1: `assign`
    spans a keyword and its value of 12 or more characters, `access` a cloud access key, and `hex`
    16 or more lowercase hexadecimal digits. Null and empty texts return an empty array.
    """
    return map_texts(text, lambda text: _scan_text(text, min_score), pa.list_(_FINDING))


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return `doc_id` and `findings` for every row, including duplicates and rows with null ids."""
    return docs.select("doc_id", find_secrets("text", min_score).alias("findings"))


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    min_score: float = 0.5,
    length: str | None = None,
) -> DataFrame:
    """Replace each span of overlapping findings with `replacement`, keeping all rows and columns.

    `length` optionally names a character-count column to update. Rows without findings, including
    those with null text, are unchanged.
    """

    def redact(text: str) -> str | None:
        segments, cursor = [], 0
        for finding in _scan_text(text, min_score):
            if not segments or finding.start > cursor:
                segments.append(text[cursor : finding.start])
            cursor = max(cursor, finding.end)
        return replacement.join([*segments, text[cursor:]]) if segments else None

    redacted = map_texts("text", redact, pa.string())
    updates = {"text": redacted} | ({length: F.length(redacted)} if length else {})
    return docs.withColumns(
        {name: F.coalesce(column, name) for name, column in updates.items()}
    )
