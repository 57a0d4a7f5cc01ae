"""Extraction of required literals from Java regexes, used as a prefilter to skip texts that can't match.

The analysis is conservative and never rules out a possible match: any token that isn't clearly a literal ends the
current literal, and patterns with unsupported syntax have no required literals. Literals and texts are compared
case-insensitively, so the pattern's own flags don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace, upper

_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"
# Quoted sequences, control escapes, and the x flag, which ignores whitespace and comments in a pattern.
_UNSUPPORTED_SYNTAX = re.compile(r"\\[Qc]|\(\?[A-Za-z-]*x[A-Za-z-]*[:)]")
_TOKEN = re.compile(
    r"""(?: (?P<other> \(\?[A-Za-z-]*\) | [.^$] | \[(?=(?P<start>\^?\]?))(?P=start)(?:\\.|[^\[\]\\])*\]
                | \\(?:[pPxNb]\{[^}]*\} | [pP]. | x.. | u.... | k<[^>]*> | [0-9]+ | [A-Za-z]) )
          | (?P<lookaround> \(\?<?[=!] )
          | (?P<group> \((?:\?(?:[A-Za-z-]*: | > | <[^>]*>))? )
          | (?P<end> \) )
          | (?P<bar> \| )
          | (?P<literal> \\. | [^\[{*+?\\] ) )
        (?P<repeat> (?:[*+?] | \{[0-9]+(?:,[0-9]*)?\}) [+?]? )?""",
    re.VERBOSE | re.DOTALL,
)
# Latin, Greek and Cyrillic letters whose case mappings are stable across Unicode versions, plus symbols and ideographs.
_CASE_FOLD_SAFE_CHAR = re.compile(
    "[\x00-\u017f\u0391-\u03c9\u0400-\u045f\u2000-\u20bf\u3000-\u9fff]"
)

Literals = frozenset[str]


def fold_case(text: Column) -> Column:
    """Case-fold text for matching against ``required_literals``."""
    return replace(upper(lower(text)), lit(_DOT_ABOVE), lit(""))


def _is_optional(token: re.Match) -> bool:
    return bool(re.match(r"[*?]|\{0+\D", token["repeat"] or ""))


def _parse_alternatives(tokens: Iterator[re.Match]) -> Literals:
    """Parse to the end of the current group and return each alternative's most selective literals, possibly empty."""
    literals = set()
    candidates = []
    current_literal = ""
    while True:
        token = next(tokens, None)
        is_required = (
            token
            and token["literal"]
            and _CASE_FOLD_SAFE_CHAR.match(token["literal"][-1])
            and not _is_optional(token)
        )
        if is_required:
            current_literal += (
                token["literal"][-1].lower().upper().replace(_DOT_ABOVE, "")
            )
        if not is_required or token["repeat"]:
            candidates = [*candidates, frozenset([current_literal])]
            current_literal = ""

        if token is None or token["end"] or token["bar"]:
            literals |= max(
                candidates,
                key=lambda candidate: (min(map(len, candidate)), -len(candidate)),
            )
            candidates = []
        if token is None or token["end"]:
            return frozenset([""] if token and _is_optional(token) else literals)
        if token["group"]:
            candidates.append(_parse_alternatives(tokens))
        elif token["lookaround"]:
            _parse_alternatives(tokens)


def required_literals(pattern: str) -> Literals:
    """Return a set of literals, at least one of which occurs in the ``fold_case`` of any text a valid pattern matches.

    A set that contains the empty string imposes no constraint.
    """
    tokens = list(_TOKEN.finditer(pattern))
    if _UNSUPPORTED_SYNTAX.search(pattern) or sum(
        len(token[0]) for token in tokens
    ) < len(pattern):
        return frozenset([""])
    return _parse_alternatives(iter(tokens))
