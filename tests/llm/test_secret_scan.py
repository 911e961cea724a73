"""Tests for secret scanning. All keys and passwords are fake test data."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows
from trackpulse.llm.queries import secret_findings
from trackpulse.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
)
from trackpulse.llm.secret_scan import lowest_accepted_bin, scan_secrets

ORDINARY_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/editor",
    "how-to-bake-bread-in-10-easy-steps",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "31415926535897932384626433",
    "x" * 40,
]


def random_key(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_matches_five_percent_critical_values(statistic, degrees):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_p_values_are_calibrated_for_random_keys(encoding):
    rng = random.Random(0)
    assert infer_encoding(random_key(rng, encoding, 400)) == encoding
    for length in (24, 64):
        p_values = [
            randomness_p_value(random_key(rng, encoding, length), encoding)
            for _ in range(600)
        ]
        assert 0.04 < sum(p < 0.1 for p in p_values) / len(p_values) < 0.16


def test_randomness_tests_reject_sequential_patterns_and_ordinary_tokens():
    assert serial_correlation_test(list(range(32))) < 1e-4
    assert runs_test([0, 15] * 16, 16) < 1e-4
    assert all(
        randomness_p_value(token, infer_encoding(token)) < 0.05
        for token in ORDINARY_TOKENS
    )


def test_cutoff_rises_with_share_of_ordinary_tokens():
    uniform_bins = dict.fromkeys(range(200), 10)
    skewed_bins = {
        index: count + 5000 // (index + 1) ** 2 * (index < 20)
        for index, count in uniform_bins.items()
    }
    assert lowest_accepted_bin(uniform_bins, 0.05) == 0
    assert (
        10
        < lowest_accepted_bin(skewed_bins, 0.05)
        < lowest_accepted_bin(skewed_bins, 0.001)
    )
    assert lowest_accepted_bin({0: 900, 3: 2}, 0.05) == 4


def test_query_reports_spans_and_digest_for_known_patterns(spark, tmp_path):
    digest, access_key = "0f" * 16, "AKIA" + "Z7" * 6
    cases = {
        '😀 API_key" : "abcd.123" token=short1': "assign:2:22",
        f"Token={digest}": "assign:0:38,hex:6:38",
        f"{access_key} {access_key[:-1]} {digest[:-1]}": "access:0:16",
        # The rejected match consumes the second keyword, and the long s (U+017F) must not match "s".
        "token=secret: abcdefgh ſecret=abcdefgh": "",
        "w " * 300_000 + "passwd:12345678": "assign:600000:600015",
        **dict.fromkeys(EDGE_CASE_TEXTS, ""),
    }
    expected = [
        (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            sha256(spans.encode()).hexdigest(),
            spans,
            0,
        )
        for doc_id, spans in enumerate(cases.values())
    ]
    assert_same_rows(
        secret_findings(spark, write_documents(tmp_path, enumerate(cases))), expected
    )


def test_detects_injected_keys_with_high_recall_and_precision(spark):
    rng = random.Random(1)
    keys = [
        random_key(rng, rng.choice(["base32", "base62", "base64"]), rng.randint(24, 60))
        for _ in range(600)
    ]
    words = [
        re.sub("[^a-z]", "", random_text(rng, 12))[: rng.randint(20, 40)]
        for _ in range(3000)
    ]
    tokens = [*keys, *words, *ORDINARY_TOKENS]
    docs = create_documents_df(
        spark, [(doc_id, f"é {token}.") for doc_id, token in enumerate(tokens)]
    )
    findings = {
        doc_id: spans[0] for doc_id, spans in collect_rows(scan_secrets(docs)) if spans
    }
    assert all(
        (span["start"], span["end"]) == (2, 2 + len(tokens[doc_id]))
        for doc_id, span in findings.items()
    )
    true_positives = sum(doc_id < len(keys) for doc_id in findings)
    assert true_positives >= 0.93 * len(keys) and true_positives >= 0.95 * len(findings)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "secret=abcdefgh"), (1, "secret=abcdefgh"), (None, "secret=abcdefgh")]
    span = {"kind": "assign", "start": 0, "end": 15, "p_value": None}
    assert_same_rows(
        scan_secrets(create_documents_df(spark, rows)),
        [(doc_id, [span]) for doc_id, _ in rows],
    )
    assert scan_secrets(create_documents_df(spark, [])).count() == 0
