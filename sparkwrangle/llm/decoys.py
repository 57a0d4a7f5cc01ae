"""Generates decoys: long non-secret tokens made of concatenated words, like code identifiers, paths and slugs."""

from __future__ import annotations

import numpy as np

from sparkwrangle.llm.randomness import ENCODINGS, to_symbols

# Vowels and consonants, weighted by approximate English letter frequency.
_VOWELS = "aaaaaaaaeeeeeeeeeeeeiiiiiiiooooooouuu"
_CONSONANTS = "bbcccddddffgghhhhjkllllmmmnnnnnnnpppqrrrrrrsssssssttttttttvwxyyz"
# Digits are skewed towards small values, as in counters, dates and versions.
_DIGITS = "000000001111112222223334456789"
# Vowel and consonant runs alternate. These are their respective probabilities of ending after each letter.
_RUN_END_PROBABILITIES = (0.88, 0.6)
_WORD_LENGTHS = range(2, 10)
# The fractions of words that are numbers and upper-case acronyms.
_NUMBERS, _ACRONYMS = 0.25, 0.04


def _sample_characters(
    characters: str, count: int, rng: np.random.Generator
) -> np.ndarray:
    return rng.choice(np.frombuffer(characters.encode(), np.uint8), count)


def _words(alphabet: str, n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Generate concatenated, capitalised pseudo-words, with numbers and separators if the alphabet includes them."""
    is_number = rng.random(n_words) < _NUMBERS * any(map(str.isdigit, alphabet))
    is_acronym = rng.random(n_words) < _ACRONYMS
    lengths = np.where(
        is_number | is_acronym,
        rng.integers(1, 5, n_words),
        rng.choice(_WORD_LENGTHS, n_words),
    )
    size = lengths.sum()
    starts = np.cumsum(lengths) - lengths

    is_vowel = np.repeat(
        np.arange(size) % 2 == 0, rng.geometric(np.resize(_RUN_END_PROBABILITIES, size))
    )[:size]
    text = np.where(
        is_vowel,
        _sample_characters(_VOWELS, size, rng),
        _sample_characters(_CONSONANTS, size, rng),
    )
    is_upper = np.repeat(is_acronym, lengths)
    is_upper[starts] = True
    text[is_upper] -= ord("a") - ord("A")
    text = np.where(
        np.repeat(is_number, lengths), _sample_characters(_DIGITS, size, rng), text
    )
    if separators := "".join(
        character for character in alphabet if not character.isalnum()
    ):
        separator_offsets = starts[rng.random(n_words) < 0.5]
        text = np.insert(
            text,
            separator_offsets,
            _sample_characters(separators, len(separator_offsets), rng),
        )
    return text


def generate_decoys(
    encoding: str, length: int, count: int, seed: list[int]
) -> np.ndarray:
    """Return a ``(count, length)`` array of symbols with one decoy per row. Deterministic for a given seed."""
    rng = np.random.default_rng(seed)
    symbols = np.zeros(0, np.int8)
    while len(symbols) < count * length:
        text = _words(ENCODINGS[encoding], count * length // 4 + 1, rng)
        symbols = np.append(symbols, to_symbols(text, encoding))
    return symbols[: count * length].reshape(count, length)
