"""Tokenise a batch of texts into hashed tokens, both verbatim and as templates with typed slots."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sparkwrangle.llm.batches import (
    GOLDEN_RATIO_64,
    SpanHasher,
    positions_to_rows,
    run_starts,
    mix64,
)

LITERAL, NUMBER, NAME, UNIT = range(4)
_SEPARATOR, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
_CODE_POINTS = 2**16


@dataclass(frozen=True)
class SlotWords:
    """English word lists for slot detection: numbers, units, and stop words that are not names even when capitalised.

    Any other word directly after a number is also treated as a unit, unless it is in ``openers`` or ``connectives``.
    """

    numbers: str = """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
        eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
        dozen"""
    units: str = """
        mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
        kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
        mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
        ml l liter liters litre litres pint pints gallon gallons cup cups
        seconds min minute minutes hr hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros usd eur percent degree degrees celsius fahrenheit"""
    openers: str = """
        a after all an and are as at before but by calculate can compute did do does each every find for from given he
        her his how i if in is it its let no of on she so suppose that the their then there these they this to was we
        what when where which while who why will with you"""
    connectives: str = """
        be divided equals has have into less minus more multiplied or over per plus than times were"""


class Tokens(NamedTuple):
    """The tokens of a batch, in order, as parallel arrays of row index, token kind and content hash."""

    row: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return each token's comparison key: the value for a literal, or the kind for a slot."""
        return np.where(self.kind == LITERAL, self.value, self.kind)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of canonical tokens that lies within a single text."""
        n_windows = max(len(self.row) - width + 1, 0)
        canonical = self.canonical()
        hashes = np.full(n_windows, width, np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_RATIO_64
            hashes += canonical[offset : offset + n_windows]
        starts = np.flatnonzero(self.row[:n_windows] == self.row[width - 1 :])
        return starts, mix64(hashes[starts])


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SEPARATOR)


class Canonicaliser:
    """Tokenises text into letter runs, digit runs and single ideographs, ignoring case, punctuation and whitespace."""

    def __init__(self, words: SlotWords):
        characters = [chr(code) for code in range(_CODE_POINTS)]
        self._classes = np.array(
            [_character_class(character) for character in characters], np.uint8
        )
        self._folded = np.array(
            [ord(character.casefold()[0]) for character in characters], np.uint32
        )
        self._capital = np.array([character.isupper() for character in characters])
        self._space = np.array(
            [unicodedata.category(character) == "Zs" for character in characters]
        )
        self._hash = SpanHasher()

        vocab = {
            LITERAL: words.openers + " " + words.connectives,
            UNIT: words.units,
            NUMBER: words.numbers,
        }
        tokens, *_ = self._split(list(vocab.values()))
        order = np.argsort(tokens.value)
        self._listed = tokens.value[order]
        self._listed_kinds = np.array(list(vocab), np.uint8)[tokens.row[order]]
        self._maybe_listed = np.zeros(2**16, bool)
        self._maybe_listed[self._listed >> 48] = True
        # Reset the hasher so its cached tables are not serialised with every task.
        self._hash = SpanHasher()

    def _split(
        self, texts: list[str]
    ) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenise the texts, tagging digit runs as numbers.

        Returns the tokens and three masks: capitalised, single uppercase letter, and adjacent to the previous token.
        """
        # Expand the sharp s first: it is the only common letter that gets longer under case conversion.
        texts = [text.replace("ß", "ss") for text in texts]
        codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        codes = np.minimum(codes, _CODE_POINTS - 1, dtype=np.intp)
        classes = self._classes[codes]
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH))
            + 1
        )
        is_token = classes[boundaries[:-1]] != _SEPARATOR
        starts = boundaries[:-1][is_token]
        ends = boundaries[1:][is_token]
        kinds = np.where(classes[starts] == _DIGIT, np.uint8(NUMBER), np.uint8(LITERAL))
        is_capitalised = self._capital[codes[starts]] & ~self._capital[codes[ends - 1]]
        tokens = Tokens(
            positions_to_rows(starts, offsets),
            kinds,
            self._hash(self._folded[codes], starts, ends),
        )
        gaps = starts - np.roll(ends, 1)
        is_adjacent = (gaps == 0) | (gaps == 1) & self._space[codes[starts - 1]] & (
            tokens.row == np.roll(tokens.row, 1)
        )
        return (
            tokens,
            is_capitalised,
            self._capital[codes[starts]] & (ends - starts == 1),
            is_adjacent,
        )

    def views(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return verbatim and template tokens. Templates collapse each run of numbers, names or units into one slot."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        tokens, is_capitalised, is_symbol, is_adjacent = self._split(decoded)
        kinds = np.where(is_capitalised, np.uint8(NAME), tokens.kind)
        candidates = np.flatnonzero(self._maybe_listed[tokens.value >> 48])
        vocab_indices = np.minimum(
            np.searchsorted(self._listed, tokens.value[candidates]),
            len(self._listed) - 1,
        )
        in_vocab = self._listed[vocab_indices] == tokens.value[candidates]
        kinds[candidates[in_vocab]] = self._listed_kinds[vocab_indices[in_vocab]]
        is_adjacent[candidates[in_vocab]] &= is_symbol[candidates[in_vocab]]
        kinds[is_adjacent & (np.roll(kinds, 1) == NUMBER) & (kinds != NUMBER)] = UNIT

        is_start = kinds == LITERAL
        is_start[run_starts(4 * tokens.row + kinds)] = True
        starts = np.flatnonzero(is_start)
        template = Tokens(
            tokens.row[starts], kinds[starts], np.add.reduceat(tokens.value, starts)
        )
        return tokens._replace(kind=np.zeros_like(kinds)), template
