"""Tests comparing the generic DataFrame operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, executed_plan, collect_rows
from trackpulse.operators import merge, ordering
from trackpulse.operators.graph import connected_components, page_rank
from trackpulse.operators.histogram import histogram
from trackpulse.operators.sampling import sample_per_group
from trackpulse.session import session_settings


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", None]))
    ),
    st.randoms(),
)
def test_merges_are_invariant_to_order_batching_and_duplicates(spark, entries, rng):
    rows = [(key, value, [1, index]) for index, (key, value) in enumerate(entries)]
    input_rows = rows + rows[::2]
    rng.shuffle(input_rows)
    schema = "id int, value string, origin array<bigint>"
    first_batch_df, second_batch_df = (
        spark.createDataFrame(input_rows[start::2], schema) for start in (0, 1)
    )
    for deduplicate, rows_by_precedence in (
        (merge.keep_last, rows),
        (merge.keep_first, rows[::-1]),
    ):
        merged_df = deduplicate(
            merge.union_tables(deduplicate(first_batch_df, ["id"]), second_batch_df),
            ["id"],
        )
        assert_same_rows(
            merged_df, {row[0]: row for row in rows_by_precedence}.values()
        )


def test_union_aligns_columns_by_name(spark):
    left_df = spark.createDataFrame([(1, "x"), (1, "x")], "id int, name string")
    right_df = spark.createDataFrame(
        [(None, "x", 1), (7, "y", 2)], "genre int, name string, id int"
    )
    assert merge.union_tables(left_df, right_df).count() == 4
    assert_same_rows(
        merge.union_distinct(left_df, right_df, left_df), [(1, "x", None), (2, "y", 7)]
    )


def test_row_numbers_have_no_gaps_across_partitions(spark, many_partitions):
    numbered_df = ordering.with_row_number(spark.range(1000), [F.desc("id")])
    assert_same_rows(numbered_df, [(number, 999 - number) for number in range(1000)])


def test_ranks_and_medians_with_skewed_keys_and_values(spark, many_partitions, salting):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", None, f"g{n % 150}"]), rng.choice([0.0, rng.random()]))
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "name string, score double")

    ranks = [
        (score, name, 1 + sum(other > score for _, other in rows))
        for name, score in rows
    ]
    assert_same_rows(ordering.rank_descending(df, "score", "rank"), ranks)

    medians = [
        (name, statistics.median(s for n, s in rows if n == name))
        for name in {name for name, _ in rows}
    ]
    assert_same_rows(ordering.exact_median(df, ["name"], "score", "median"), medians)


def test_top_k_per_group_merges_results_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn(
        "parity", F.nullif(F.col("id") % 2, F.lit(0))
    )
    top_k_df = ordering.top_k_per_group(
        df, ["parity"], [F.desc(F.col("id") % 500), F.asc("id")], 2
    )
    assert_same_rows(
        top_k_df, [(499, 1, 1), (999, 1, 2), (498, None, 1), (998, None, 2)]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 4, 5, 10, 10, None], [(1, 0.0, 5.0, 2), (2, 5.0, 10.0, 3)]),
        ([7, 7], [(1, 7.0, 7.0, 2)]),
        ([-(2**31), 2**31 - 1], [(1, -(2.0**31), -0.5, 1), (2, -0.5, 2.0**31 - 1, 1)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, expected):
    df = spark.createDataFrame([(value,) for value in values], "size int")
    assert collect_rows(histogram(df, "size", 2, "rows")) == expected


def test_connected_components_of_path_star_and_cycle_graphs(spark, salting):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((350, n) for n in range(300, 400)),
    ]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    expected = [
        *((n, 0) for n in range(1, 100)),
        *((n, 300) for n in range(301, 400)),
        (501, 500),
        (502, 500),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_page_rank_equals_power_iteration(spark, salting):
    edges = [*((0, n) for n in range(1, 30)), (1, 2), (2, 1), (2, 3), (40, 41), (5, 5)]
    directed_edges = {pair for a, b in edges if a != b for pair in ((a, b), (b, a))}
    degrees = Counter(a for a, _ in directed_edges)
    ranks = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(7):
        contributions = {
            node: sum(ranks[a] / degrees[a] for a, b in directed_edges if b == node)
            for node in ranks
        }
        ranks = {
            node: 0.15 / len(degrees) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    result_df = page_rank(spark.createDataFrame(edges, "a int, b int"), iterations=7)
    assert_same_rows(
        result_df, [(node, degrees[node], rank) for node, rank in ranks.items()]
    )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    rows = (
        [("big", -1)] * 3000
        + [("big", n) for n in range(6000)]
        + [("small", 1)] * 3
        + [(None, 1)]
    )
    df = spark.createDataFrame(rows, "name string, value int")
    sample = collect_rows(sample_per_group(df, "name", 900))

    assert Counter((name, weight) for name, _, weight in sample) == {
        ("big", 10.0): 900,
        ("small", 1.0): 3,
    }
    value_counts = Counter(value for name, value, _ in sample if name == "big")
    assert 250 < value_counts.pop(-1) < 350
    assert set(value_counts.values()) == {1}
    assert 2750 < statistics.mean(value_counts) < 3250
    assert_same_rows(sample_per_group(df.repartition(3), "name", 900), sample)
    assert sorted(collect_rows(sample_per_group(df, "name", 900, seed=1))) != sorted(
        sample
    )


@pytest.mark.parametrize("limit", [10, 0])
def test_small_upsert_does_not_shuffle_unaffected_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(merge, "MAX_BROADCAST_CHANGES", limit)
    stored_df = spark.range(1000).select(
        F.nullif("id", F.lit(0)).alias("id"), F.lit(1).alias("origin")
    )
    changes_df = spark.createDataFrame(
        [(None, 2), (5, 2), (6, 0), (2000, 2)], "id long, origin int"
    )
    input_counts = []

    def deduplicate(df):
        input_counts.append(df.count())
        return merge.keep_last(df, ["id"])

    result_df = merge.merge_changes(stored_df, changes_df, 4, ["id"], deduplicate)
    assert executed_plan(result_df).count("Exchange hashpartitioning") == 1
    assert input_counts == [7 if limit else 1004]
    assert_same_rows(result_df, merge.keep_last(stored_df.union(changes_df), ["id"]))
