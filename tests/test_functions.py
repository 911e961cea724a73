"""Unit tests for the text, temporal and metric column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, utc
from trackpulse.functions import metrics, temporal, text


@pytest.fixture
def check(spark):
    def check_cases(function, input_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {input_type}"
        )
        assert collect_rows(input_df.select(function(F.col("value")))) == [
            (expected,) for _, expected in cases
        ]

    return check_cases


def test_normalize_name_keeps_inner_spaces_and_tabs(check):
    cases = [
        ("Song - (Live)", "song  live"),
        (' "ÉTÉ" -', "été"),
        ("\tA ", "\ta "),
        (None, None),
    ]
    check(text.normalize_name, "string", cases)
    check(
        lambda name: text.normalize_name(name, trim=False),
        "string",
        [("Song -", "song ")],
    )
    check(
        lambda name: text.normalize_name(name, strip=False),
        "string",
        [(" Hip-Hop ", "hip-hop")],
    )


def test_clean_text(check):
    cases = [
        ("Hit #summer 🔥 (Live)", "Hit summer Live"),
        ("Zoé – Halo!", "Zoé Halo!"),
        ("Don't Stop", "Dont Stop"),
        ("R&B-mix", "RB-mix"),
        ("Café ❤️", "Cafe"),
        ("\x1ca \t　b_½?\n", "a b_½?"),
        ("𠀋 コヮ", "𠀋 コヮ"),
        ("🔥", ""),
        (None, None),
    ]
    check(text.clean_text, "string", cases)
    check(lambda title: text.clean_text(text.clean_text(title)), "string", cases)


def test_word_tag_and_artist_helpers(check):
    check(
        text.words,
        "string",
        [("-a_b 12c, é!", ["a", "b", "12c", "é"]), ("?!", []), (None, None)],
    )
    check(
        text.split_tags, "string", [("Rock, rock ,,\tpop", ["rock", "\tpop"]), ("", [])]
    )
    check(
        text.join_tags, "array<string>", [(["a", None, ""], "a,"), ([], ""), (None, "")]
    )
    check(text.spelling_key, "string", [("Zoé & Bö-2", "zoebo2"), ("Эля", "эля")])
    artist_cases = [
        ([("a",), ("b",)], "a"),
        ([(None,), ("b",)], None),
        ([], None),
        (None, None),
    ]
    check(text.first_artist, "array<struct<name: string>>", artist_cases)


def test_parse_release_date(check):
    valid = [
        ("1999", date(1999, 1, 1)),
        ("1999-07-04", date(1999, 7, 4)),
        ("0001", date(1, 1, 1)),
    ]
    invalid = [
        "1999-07",
        "2021-02-30",
        "0000",
        "0000-01-01",
        "1999\n",
        " 1999",
        "1999-7-4",
        "١٩٩٩",
        "",
        None,
    ]
    check(
        temporal.parse_release_date,
        "string",
        valid + [(value, None) for value in invalid],
    )


def test_iso_duration_seconds(check):
    valid = [
        ("PT4M13S", 253),
        ("P1DT2H", 93600),
        ("P0D", 0),
        ("P1W", 604800),
        ("PT1.5S", 1.5),
        ("PT0,5S", 0.5),
    ]
    invalid = [
        "P1M",
        "P1Y",
        "P",
        "PT",
        "P1DT",
        "PT1S\n",
        "pt1s",
        "-PT1S",
        "4:13",
        "",
        None,
    ]
    check(
        temporal.iso_duration_seconds,
        "string",
        valid + [(value, None) for value in invalid],
    )


def test_parse_instant_defaults_to_utc_without_offset(check):
    valid = [
        ("2024-01-02T03:04:05Z", "2024-01-02 03:04:05"),
        ("2024-01-02T03:04:05", "2024-01-02 03:04:05"),
        ("2024-01-02T03:04:05.25+05:30", "2024-01-01 21:34:05.25"),
        ("2024-01-02T03:04:05,5-0800", "2024-01-02 11:04:05.5"),
        ("2024-01-02T03:04+01", "2024-01-02 02:04"),
        ("2024-01-02T03:04", "2024-01-02 03:04"),
        ("2024-01-02", "2024-01-02 00:00"),
    ]
    invalid = [
        "2024-02-30T00:00:00Z",
        "2024-01-02T25:00:00Z",
        "2024",
        "now",
        "unknown",
        "",
        None,
    ]
    cases = [(value, utc(timestamp)) for value, timestamp in valid] + [
        (value, None) for value in invalid
    ]
    check(temporal.parse_instant, "string", cases)


def test_utc_conversions_are_unaffected_by_session_dst(check):
    timestamps = [
        "2023-11-05 06:30:00.000001",
        "2023-11-05 07:30:00.000001",
        "1969-12-31 23:59:59",
    ]
    check(
        temporal.utc_wall_time,
        "timestamp",
        [(utc(ts), datetime.fromisoformat(ts)) for ts in timestamps],
    )
    check(temporal.utc_date, "timestamp", [(utc("2024-01-01 00:30"), date(2024, 1, 1))])
    check(
        temporal.minute_label,
        "timestamp",
        [(utc("2024-03-10 02:30:59"), "2024-03-10 02:30")],
    )


def test_numeric_conversions(check):
    check(
        temporal.millis_to_seconds,
        "bigint",
        [(201_999, 201), (-1_999, -1), (1 << 60, None), (None, None)],
    )
    check(
        metrics.counter,
        "string",
        [("5000000000", 5_000_000_000), ("1.5", 0), ("9" * 19, 0), (None, 0)],
    )


def test_engagement_rate_treats_zero_views_as_one(check):
    def compute_rate(views):
        return metrics.engagement_rate(F.lit(5), F.lit(1), F.lit(2), views)

    check(compute_rate, "bigint", [(100, 0.08), (0, 8.0)])


def test_high_virality_requires_rate_above_threshold_and_recent_release(check):
    def classify_virality(row):
        return metrics.virality_potential(
            row["rate"], row["released"], date(2024, 6, 15)
        )

    cases = [
        ((0.06, date(2024, 5, 16)), "High"),
        ((0.06, date(2030, 1, 1)), "High"),
        ((0.06, date(2024, 5, 15)), "Medium"),
        ((0.06, None), "Medium"),
        ((0.05, date(2024, 6, 1)), "Medium"),
        ((0.02, date(2024, 6, 1)), "Low"),
        ((None, date(2024, 6, 1)), "Low"),
    ]
    check(classify_virality, "struct<rate: double, released: date>", cases)
