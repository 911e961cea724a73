from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows, executed_plan, collect_rows
from trackpulse.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    source_rates,
)
from trackpulse.llm.queries import PRODUCTION_MIX, source_mix


def make_sized_documents(**sizes):
    return [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]


def reference_targets(sizes):
    """Compute the expected target per source by iteratively capping targets and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    remaining_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while remaining_weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * words_per_weight, 3.0 * sizes[source]
            )
    return targets


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 900, "a": 2, "b": 110, "é": 70, "😀": 0, "￮": 400, None: 300}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    rates_df = source_rates(create_documents_df(spark, rows), PRODUCTION_MIX)
    assert_same_rows(
        collect_rows(rates_df, "source", "target"), reference_targets(sizes).items()
    )


def test_named_weight_rates_are_capped_when_budget_is_unreachable(spark):
    config = MixConfig(named_weights({"a": 1, "b": 5}), budget=10, max_repeats=2)
    rates_df = source_rates(
        create_documents_df(spark, make_sized_documents(a=10, b=30, unnamed=50)), config
    )
    assert_same_rows(
        collect_rows(rates_df, "source", "rate"),
        [("a", 2.0), ("b", 2.0), ("unnamed", 0.0)],
    )


def test_mix_meets_targets_regardless_of_partitioning(spark, salting):
    sources = ["hot", "hot", "hot", "x", "y", None]
    rows = [
        (doc_id, "w " * (1 + doc_id % 7), sources[doc_id % 6]) for doc_id in range(6000)
    ]
    docs = create_documents_df(spark, rows)
    plan = collect_rows(
        plan_mix(docs, PRODUCTION_MIX),
        "doc_id",
        "size",
        "source",
        "target",
        "rate",
        "copies",
    )
    sampled_word_counts = Counter()
    for _, size, source, target, rate, copies in plan:
        assert copies in (int(rate), int(rate) + 1) and copies <= 3
        sampled_word_counts[source, target] += size * copies
    assert all(
        n_words == pytest.approx(target, rel=0.08)
        for (_, target), n_words in sampled_word_counts.items()
    )

    mixed_df = mix_sources(docs.repartition(5), PRODUCTION_MIX)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_rows(mixed_df, "doc_id", "copies")) == Counter(
        {(row[0], "extra"): row[-1] for row in plan}
    )


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "w " * 200_000),
        (21, "twice"),
        (21, "twice"),
        (None, "no id"),
    ]
    sizes = [0, 0, 0, 0, 1, 2, 1, 7, 200_000, 1, 1, 2]
    plan_df = plan_mix(
        create_documents_df(spark, rows), MixConfig(cyclic_weights([1]), budget=2)
    )
    expected = [(row[0], size, 2) for row, size in zip(rows, sizes, strict=True)]
    assert_same_rows(collect_rows(plan_df, "doc_id", "size", "copies"), expected)


@pytest.mark.parametrize("rows", [[], make_sized_documents(a=0, b=0)])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert mix_sources(create_documents_df(spark, rows), PRODUCTION_MIX).count() == 0


def test_query_matches_reference_on_sample_data_without_python_udfs(spark, sample_dir):
    result = source_mix(spark, sample_dir)
    sizes = Counter()
    for source, size in collect_rows(result, "source", "size"):
        sizes[source] += size
    expected = [
        (source, sizes[source], target)
        for source, target in reference_targets(sizes).items()
    ]
    assert_same_rows(
        set(collect_rows(result, "source", "source_size", "target")), expected
    )
    assert not any(
        operator in executed_plan(result) for operator in ("Python", "Arrow", "Pandas")
    )
