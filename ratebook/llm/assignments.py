"""Extract literal assignments from source code and config files, with constant propagation.

A small lexer handles the syntax shared by Python, JavaScript, Go, Java, PHP, shell, JSON, YAML,
TOML and INI: a name, an assignment operator, and strings or names concatenated with `+` or `.`.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_OPERATOR = re.compile(r":=|=>|(?<![=!<>])=(?!=)|(?<!:):(?![:/])")

# Matched against the reversed text from the operator: an optional type annotation, then the name.
_REVERSED_TARGET = re.compile(
    r"""[ \t]*(?:(?:rts|gnirt[sS])[ \t]*:)?\]?["']?([\w.-]*[^\W\d])\$?"""
)

_TERM = re.compile(
    r"""[ \t]*(?:
        (?P<prefix>[bfr]{0,2})(?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;:=&(){}\[\]<>])++(?:=+(?!\S))?)(?![(\[])
    )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*[+.](?=[ \t\"'`$])|(?<=[\"'`])[ \t]*\+")
_PLACEHOLDER = re.compile(r"\$?\{(\w+)\}|\$(\w+)")

# Prevents exponential memory growth when a constant is repeatedly concatenated with itself.
_MAX_CONSTANT_LENGTH = 2**14


class Constant(NamedTuple):
    """A resolved value and the source spans of the literals it was built from."""

    value: str
    spans: frozenset[tuple[int, int]]


def _interpolate_literal(
    match: re.Match, group: str, symbols: dict[str, Constant]
) -> Iterator[Constant]:
    """Yield the parts of a quoted or unquoted literal, resolving placeholders from `symbols`."""
    text, (start, end) = match.string, match.span(group)
    for placeholder in _PLACEHOLDER.finditer(text, start, end):
        if constant := symbols.get(placeholder[1] or placeholder[2]):
            yield Constant(
                text[start : placeholder.start()], {(start, placeholder.start())}
            )
            yield constant
            start = placeholder.end()
    yield Constant(text[start:end], {(start, end)})


def _parse_constant(text: str, pos: int, symbols: dict[str, Constant]) -> Constant:
    parts = []
    while term := _TERM.match(text, pos):
        names = (term["bare"] or "").split("+")
        if all(name in symbols for name in names):
            parts += map(symbols.get, names)
        else:
            parts += _interpolate_literal(
                term, "bare" if term["bare"] else "string", symbols
            )
        if not (concat_match := _CONCAT_OPERATOR.match(text, term.end())):
            break
        pos = concat_match.end()
    spans = frozenset(span for part in parts if part.value for span in part.spans)
    return Constant("".join(part.value for part in parts), spans)


def parse_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield `(name, constant)` for each constant assignment, in source order.

    A name resolves to its most recently assigned constant. Calls and subscripts are not constants.
    """
    symbols, reversed_text = {}, text[::-1]
    for operator in _OPERATOR.finditer(text):
        if target := _REVERSED_TARGET.match(
            reversed_text, len(text) - operator.start()
        ):
            name = target[1][::-1]
            constant = _parse_constant(text, operator.end(), symbols)
            symbols.pop(name, None)
            if constant.value:
                yield name, constant
                if len(constant.value) <= _MAX_CONSTANT_LENGTH:
                    symbols[name] = constant
