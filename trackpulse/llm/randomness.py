"""Statistical tests of whether a token's characters were drawn at random from its encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Common key encodings, smallest alphabet first. Each lists its character classes in symbol value order.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64_url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None if there is none.

    All-letter and all-digit tokens are treated as base62. Ordinary words and numbers look the same, so they are not
    evidence of a smaller alphabet.
    """
    if token.isalpha() or token.isdigit():
        return "base62"
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the tests' combined p-value: roughly uniform for random tokens, near 0 for words, paths and patterns."""
    alphabet = _SYMBOL_VALUES[encoding]
    values = [alphabet[symbol] for symbol in token]
    counts = Counter(token)
    classes = ENCODINGS[encoding]
    p_values = (
        uniformity_test([counts[symbol] for symbol in alphabet], [1] * len(alphabet)),
        # Short tokens have few repeated symbols, but their proportion of digits and capitals is still informative.
        uniformity_test(
            [sum(counts[symbol] for symbol in chars) for chars in classes],
            [len(chars) for chars in classes],
        ),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values),
    )
    # Apply the Sidak correction for multiple comparisons to the smallest p-value.
    return 1 - (1 - min(p_values)) ** len(p_values)


def uniformity_test(counts: Sequence[int], weights: Sequence[int]) -> float:
    """Return the p-value of Pearson's chi-squared test that ``counts`` are proportional to ``weights``."""
    scale = sum(counts) / sum(weights)
    statistic = sum(
        (count - scale * weight) ** 2 / (scale * weight)
        for count, weight in zip(counts, weights, strict=True)
    )
    return chi_squared_tail(statistic, len(counts) - 1)


def runs_test(values: Sequence[int], alphabet_size: int) -> float:
    """Return the p-value of a runs test that values switch between the alphabet's halves with probability 0.5."""
    in_upper_half = [2 * value >= alphabet_size for value in values]
    n_pairs = len(values) - 1
    n_switches = sum(a != b for a, b in pairwise(in_upper_half))
    return _two_sided_p_value((2 * n_switches - n_pairs) / math.sqrt(n_pairs))


def serial_correlation_test(values: Sequence[int]) -> float:
    """Return the p-value of a test that adjacent values are uncorrelated, using circular lag-1 autocorrelation."""
    n = len(values)
    mean = sum(values) / n
    centred = [value - mean for value in values]
    sum_of_squares = sum(value * value for value in centred)
    if sum_of_squares == 0:
        return 0.0
    correlation = (
        sum(a * b for a, b in pairwise([*centred, centred[0]])) / sum_of_squares
    )
    return _two_sided_p_value(
        (correlation * (n - 1) + 1) / math.sqrt(n * (n - 3) / (n + 1))
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, using the finite series for integer degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
