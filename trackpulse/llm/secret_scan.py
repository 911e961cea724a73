"""Detect secrets by matching known patterns and testing long tokens for randomness.

The randomness p-value is uniform for real keys and concentrated near 0 for ordinary tokens. The tests have little
power on short tokens, so the p-values of ordinary tokens depend on their length. A separate threshold is therefore
estimated from the whole corpus for each stratum (encoding and length class). The flat upper part of the p-value
histogram gives the expected number of keys per bin (Storey's estimator); any excess in a lower bin counts as false
discoveries.

The texts are read once and never shuffled. Only a fixed-size histogram is collected to the driver.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.randomness import infer_encoding, randomness_p_value
from trackpulse.llm.workers import map_texts
from trackpulse.sources.scratch import materialize

# Each known kind of secret maps to (regex, capture group containing the secret, minimum length of that group).
_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"
_SECRET_KINDS = [*PATTERNS, RANDOM]

_BINS = 200
# Bins at or above this one (p = 0.1) are assumed to contain no ordinary tokens.
_UNIFORM_START_BIN = 20
# Length classes are power-of-two ranges. Tokens of at least this length share the last class.
_MAX_LENGTH_CLASS = 256

_FINDINGS_SCHEMA = "spans array<struct<kind string, start long, end long, stratum string, p_value double>>"


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = 20
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and its secret ``spans``, ordered by start and then kind.

    A span has a ``kind``, a ``start`` and an ``end`` (zero-based code point offsets, end exclusive). The kinds in
    ``PATTERNS`` cover their whole match and may overlap each other. Kind ``random`` marks a token of at least
    ``min_length`` characters that is not fully covered by pattern matches and passes the randomness tests; these
    spans include a ``p_value``.

    Null text is treated as empty. Duplicate rows and rows with null ids are scanned like any other row.
    """
    if not 0 <= false_discovery_rate < 1 or min_length < 8:
        raise ValueError("need false_discovery_rate in [0, 1) and min_length >= 8")
    token_pattern = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}")
    findings = materialize(
        map_texts(docs, partial(_scan_text, token=token_pattern), _FINDINGS_SCHEMA),
        "secrets",
    )
    threshold_bins = F.create_map(
        *[
            F.lit(item)
            for stratum, histogram in _histograms(findings).items()
            for item in (stratum, lowest_accepted_bin(histogram, false_discovery_rate))
        ]
    ).cast("map<string, int>")
    secrets = F.filter(
        "spans",
        lambda span: (span["kind"] != RANDOM)
        | (_p_value_bin(span) >= threshold_bins[span["stratum"]]),
    )
    return findings.select(
        "doc_id",
        F.transform(secrets, lambda span: span.dropFields("stratum")).alias("spans"),
    )


def lowest_accepted_bin(
    histogram: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the lowest p-value bin that keeps the estimated false discovery rate within the given limit."""
    n_accepted = sum(
        count
        for bin_index, count in histogram.items()
        if bin_index >= _UNIFORM_START_BIN
    )
    keys_per_bin = n_accepted / (_BINS - _UNIFORM_START_BIN)
    lowest_bin = _UNIFORM_START_BIN
    for bin_index in reversed(range(_UNIFORM_START_BIN)):
        n_accepted += histogram.get(bin_index, 0)
        if (
            n_accepted - keys_per_bin * (_BINS - bin_index)
            <= false_discovery_rate * n_accepted
        ):
            lowest_bin = bin_index
    return lowest_bin


def _scan_text(text: str, token: re.Pattern) -> tuple[list[tuple]]:
    """Return spans for a text's pattern matches, plus its other long tokens with their stratum and p-value."""
    spans = [
        (kind, *match.span(), None, None)
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end, _, _ in spans:
        covered[start:end] = b"\x01" * (end - start)
    for match in token.finditer(text):
        if 0 in covered[match.start() : match.end()] and (
            encoding := infer_encoding(match[0])
        ):
            stratum = f"{encoding}/{min(len(match[0]), _MAX_LENGTH_CLASS).bit_length()}"
            spans.append(
                (RANDOM, *match.span(), stratum, randomness_p_value(match[0], encoding))
            )
    return (sorted(spans, key=lambda span: (span[1], _SECRET_KINDS.index(span[0]))),)


def _p_value_bin(span: Column) -> Column:
    return F.least(F.floor(span["p_value"] * _BINS), F.lit(_BINS - 1))


def _histograms(findings: DataFrame) -> dict[str, dict[int, int]]:
    """Count tokens by stratum and p-value bin across all documents."""
    span = F.col("span")
    tokens = findings.select(F.explode("spans").alias("span")).filter(
        span["kind"] == RANDOM
    )
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    for stratum, bin_index, count in (
        tokens.groupBy(span["stratum"], _p_value_bin(span)).count().collect()
    ):
        histograms[stratum][bin_index] = count
    return histograms
