"""Statistical tests of whether strings are consistent with uniform random sampling from an alphabet."""

from __future__ import annotations

import math
import re
import string

import numpy as np

# Alphabets commonly used to encode keys, smallest first.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "letters": string.ascii_letters,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/",
    "base64url": string.digits + string.ascii_uppercase + string.ascii_lowercase + "-_",
}
# Short strings have too few characters to test per-symbol frequencies, but enough to test per-class frequencies.
_CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "AEIOU",
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/-_",
)
_ENCODING_PATTERN = re.compile(
    "|".join(
        f"(?P<{name}>[{re.escape(alphabet)}]+)" for name, alphabet in ENCODINGS.items()
    )
)


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest alphabet containing every character of the token, or None if there is none."""
    match = _ENCODING_PATTERN.fullmatch(token)
    return match and match.lastgroup


def to_symbols(text: str | np.ndarray, encoding: str) -> np.ndarray:
    """Map characters to their alphabet indices, swapping case if needed. Characters not in the alphabet are dropped."""
    alphabet = ENCODINGS[encoding]
    lookup = np.full(128, -1, np.int8)
    for case_variant in (alphabet.swapcase(), alphabet):
        lookup[list(case_variant.encode())] = range(len(alphabet))
    symbols = lookup[
        (
            np.frombuffer(text.encode("ascii", "ignore"), np.uint8)
            if isinstance(text, str)
            else text
        )
    ]
    return symbols[symbols >= 0]


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, (z / math.sqrt(2)).tolist()), float) / 2


def _chi_squared_test(categories: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return each row's Pearson chi-squared p-value against ``probs``, using the Wilson-Hilferty approximation."""
    n_rows, length = categories.shape
    counts = np.bincount(
        (categories + len(probs) * np.arange(n_rows)[:, None]).ravel(),
        minlength=n_rows * len(probs),
    )
    statistic = (
        (counts.reshape(n_rows, -1) - length * probs) ** 2 / (length * probs)
    ).sum(axis=1)
    dof = len(probs) - 1
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance))


def _runs_test(bits: np.ndarray) -> np.ndarray:
    """Return the two-sided Wald-Wolfowitz runs test p-value for each row of booleans.

    For a constant row, return the probability that a random row is constant.
    """
    length = bits.shape[1]
    mixed_pairs = 2.0 * bits.sum(axis=1) * (~bits).sum(axis=1)
    transitions = (bits[:, 1:] != bits[:, :-1]).sum(axis=1)
    variance = np.maximum(
        mixed_pairs * (mixed_pairs - length) / length**2 / (length - 1), 1e-9
    )
    p_values = 2 * _normal_tail(
        np.abs(transitions - mixed_pairs / length) / np.sqrt(variance)
    )
    return np.where(mixed_pairs > 0, p_values, 0.5 ** (length - 1))


def _syllable_runs_test(symbols: np.ndarray, alphabet: str) -> np.ndarray:
    """Return each row's one-sided p-value for an excess of vowel-consonant transitions within words."""
    is_letter, is_upper, is_vowel = np.array(
        [(c.isalpha(), c.isupper(), c in "aeiouAEIOU") for c in alphabet]
    ).T
    continues_word = is_letter & (is_upper != any(map(str.islower, alphabet)))
    is_transition = np.outer(is_letter, continues_word) & (
        is_vowel[:, None] != is_vowel
    )
    n_pairs = symbols.shape[1] - 1
    prob = is_transition.mean()
    covariance = (
        is_transition.mean(axis=0) @ is_transition.mean(axis=1) / len(alphabet)
        - prob**2
    )
    stddev = math.sqrt(n_pairs * prob * (1 - prob) + 2 * (n_pairs - 1) * covariance)
    return _normal_tail(
        (is_transition[symbols[:, :-1], symbols[:, 1:]].sum(axis=1) - n_pairs * prob)
        / stddev
    )


def _serial_correlation_test(symbols: np.ndarray) -> np.ndarray:
    """Return each row's two-sided p-value for circular lag-1 autocorrelation (Knuth, volume 2, 3.3.2)."""
    length = symbols.shape[1]
    centred = symbols - symbols.mean(axis=1, keepdims=True)
    sum_squares = (centred**2).sum(axis=1)
    products = (centred * np.roll(centred, 1, axis=1)).sum(axis=1)
    correlation = np.divide(
        products, sum_squares, out=np.ones(len(sum_squares)), where=sum_squares > 0
    )
    stddev = math.sqrt(length * (length - 3) / (length + 1)) / (length - 1)
    return 2 * _normal_tail(np.abs(correlation + 1 / (length - 1)) / stddev)


def randomness_p_values(symbols: np.ndarray, encoding: str) -> np.ndarray:
    """Combine all tests' p-values per row using Fisher's method. The result is roughly uniform for random rows."""
    alphabet = ENCODINGS[encoding]
    class_ids = [
        next(i for i, members in enumerate(_CHARACTER_CLASSES) if character in members)
        for character in alphabet
    ]
    _, classes, class_sizes = np.unique(
        class_ids, return_inverse=True, return_counts=True
    )
    p_values = [
        _chi_squared_test(symbols, np.full(len(alphabet), 1 / len(alphabet))),
        _runs_test(symbols >= len(alphabet) // 2),
        _serial_correlation_test(symbols),
    ]
    if len(class_sizes) > 1:
        p_values.append(
            _chi_squared_test(classes[symbols], class_sizes / len(alphabet))
        )
        p_values.append(_syllable_runs_test(symbols, alphabet))
    neg_log_sum = -np.log(np.maximum(p_values, 1e-60)).sum(axis=0)
    return np.exp(-neg_log_sum) * sum(
        neg_log_sum**i / math.factorial(i) for i in range(len(p_values))
    )
