import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    sample_texts,
    write_documents,
)
from tests.support import assert_same_rows, executed_plan, collect_rows
from trackpulse.llm.license_scan import WORD_PATTERN, scan_licenses
from trackpulse.llm.license_texts import NOTICES, LicenseTemplate
from trackpulse.llm.queries import license_findings

LICENSE_NAME_LABELS = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
# Synthetic license notice with 20 distinct words.
NOTICE = [f"w{i}" for i in range(20)]


def expected_name_matches(doc_id, text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    matches = [
        (i, LICENSE_NAME_LABELS[name])
        for name in LICENSE_NAME_LABELS
        for i in range(len(words))
        if tuple(words[i : i + len(name)]) == name
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_license_names_found(result, rows):
    actual = collect_rows(
        result, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert_same_rows(actual, [expected_name_matches(*row) for row in rows])


def test_query_matches_reference_on_sample_data_without_python_udfs(spark, sample_dir):
    result = license_findings(spark, sample_dir)
    rows = sample_texts(sample_dir)
    assert_license_names_found(result, rows)
    labelled_ids = {
        doc_id for doc_id, labels in collect_rows(result, "doc_id", "labels") if labels
    }
    assert labelled_ids == {
        doc_id for doc_id, text in rows if "license" in text.lower()
    }
    assert not any(
        operator in executed_plan(result)
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_counts_license_names_at_any_position(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT License",
        "mit_license mit-LICENSE,mit\nlicense apache license general public",
        "submit license, MİT license, mit licenseé, general public general public license",
        random_text(random.Random(0), 100_000) + " Apache License",
        "mit license " * 3000,
    ]
    rows = list(enumerate(texts))
    assert_license_names_found(
        license_findings(spark, write_documents(tmp_path, rows)), rows
    )


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    variants = {
        "exact": (NOTICE, [(2, 22, 1.0)]),
        "inserted": ([*NOTICE[:10], "x", "y", *NOTICE[10:]], [(2, 24, 0.9)]),
        "dropped": ([*NOTICE[:10], *NOTICE[11:]], [(2, 21, 0.95)]),
        "changed": ([*NOTICE[:5], "x", *NOTICE[6:]], [(2, 22, 0.95)]),
        "twice": (NOTICE * 2, [(2, 22, 1.0), (22, 42, 1.0)]),
        "half": (NOTICE[:10], []),
        "swapped": ([*NOTICE[10:], *NOTICE[:10]], []),
        "torn apart": ([*NOTICE[:10], *["x"] * 9, *NOTICE[10:]], []),
    }
    rows = [
        (doc_id, f"Some words: {' '.join(words)}. End")
        for doc_id, (words, _) in enumerate(variants.values())
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, rows), [LicenseTemplate("own", " ".join(NOTICE))]
    )
    matches_by_id = dict(collect_rows(scanned_df, "doc_id", "matches"))
    for doc_id, (name, (_, expected)) in enumerate(variants.items()):
        assert [
            (match["start"], match["end"], match["score"])
            for match in matches_by_id[doc_id]
        ] == expected, name


def test_single_edit_reduces_score_by_one_word_at_any_position(spark):
    notices = [
        notice
        for notice in reversed(NOTICES)
        if notice.label == "mpl" or notice.text.startswith("Released")
    ]
    # Synthetic variants of real notices, each with one word replaced or deleted.
    cases = [
        (
            " ".join([*words[:i], *replacement, *words[i + 1 :]]),
            notice.label,
            (len(words) - 1) / len(words),
        )
        for notice in notices
        for words in [notice.text.split()]
        for i in range(len(words))
        for replacement in (["other"], [])
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    scanned_df = scan_licenses(
        create_documents_df(spark, [*rows, rows[4], (None, rows[4][1])]), notices
    )
    actual = [
        (doc_id, match["label"], match["score"])
        for doc_id, _, matches in collect_rows(scanned_df)
        for match in matches
    ]
    expected = [
        (doc_id, label, score) for doc_id, (_, label, score) in enumerate(cases)
    ]
    assert_same_rows(actual, [*expected, expected[4], (None, "mpl", 13 / 14)])


def test_each_notice_matches_only_its_own_label(spark):
    rows = [(doc_id, f"Intro. {notice.text}.") for doc_id, notice in enumerate(NOTICES)]
    for doc_id, matches in collect_rows(
        scan_licenses(create_documents_df(spark, rows), NOTICES), "doc_id", "matches"
    ):
        assert {(match["label"], match["score"]) for match in matches} == {
            (NOTICES[doc_id].label, 1.0)
        }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    duplicate_rows = [
        (1, "MIT License"),
        (2, None),
        (3, "no such words"),
        (4, f"Intro. {NOTICES[0].text}"),
    ] * 3
    rows = [*duplicate_rows, (None, "the MIT"), (None, "a License")]
    actual = [
        (doc_id, len(matches))
        for doc_id, _, matches in collect_rows(
            scan_licenses(create_documents_df(spark, rows))
        )
    ]
    assert_same_rows(
        actual, [(1, 1), (2, 0), (3, 0), (4, 1)] * 3 + [(None, 0), (None, 0)]
    )
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="between 1 and"):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("none", "...")])
