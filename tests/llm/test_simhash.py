import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    sample_texts,
    reference_components,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows
from trackpulse.llm import queries
from trackpulse.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    plan_probes,
)
from trackpulse.llm.simhash import drop_near_duplicates, simhash_groups


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - bit
        for bit, column in enumerate(zip(*hash_bits))
        if 2 * column.count("1") > len(hash_bits)
    )


def expected_components(codes, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(codes, 2)
        if (codes[a] ^ codes[b]).bit_count() <= max_distance
    ]
    return reference_components(codes, edges)


def assert_query_matches_reference(spark, data_dir):
    codes = {doc_id: reference_simhash(text) for doc_id, text in sample_texts(data_dir)}
    groups = expected_components(codes, 3)
    expected = [
        (doc_id, f"{code:016x}", groups[doc_id]) for doc_id, code in codes.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


def code_table(codes):
    return pa.table(
        {
            "node": list(codes),
            "code": np.array(list(codes.values()), np.uint64).view(np.int64),
        }
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    assert_query_matches_reference(spark, sample_dir)


def test_query_matches_reference_on_edge_case_and_long_texts(spark, tmp_path, salting):
    long_text = random_text(random.Random(3), 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        "so " * 70_000,
        "A b c d",
        "a B\tc\nD",
        *["same"] * 30,
    ]
    assert_query_matches_reference(spark, write_documents(tmp_path, enumerate(texts)))


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(3, 2048), (3, 16), (6, 2048), (1, 2048)]
)
def test_hamming_edges_yield_expected_components_on_skewed_codes(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    # Introduce skew: a third of the codes share 32 of their 64 bits.
    values = [rng.getrandbits(64) for _ in range(200)] + [
        rng.getrandbits(32) << 16 for _ in range(100)
    ]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), max_distance + rng.randint(0, 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    codes = dict(enumerate(set(values)))
    edges = find_hamming_edges(
        spark.createDataFrame(code_table(codes)), max_distance, tile_rows
    )
    assert reference_components(codes, collect_rows(edges)) == expected_components(
        codes, max_distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 4)).cumsum(axis=2) ** 3

    def total_cost(code, thresholds):
        return sum(
            costs[partition, code, t]
            for partition, t in enumerate(thresholds)
            if t >= 0
        )

    feasible = [
        thresholds
        for thresholds in product(range(-1, 4), repeat=3)
        if sum(thresholds) == 3 - 3 + 1
    ]
    for code, allocation in enumerate(allocate_thresholds(costs).T):
        assert tuple(allocation) == min(
            feasible, key=lambda thresholds, code=code: total_cost(code, thresholds)
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64)).astype(float)
    bits[:, 3::4] = bits[:, [3]]
    partitions = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(np.concatenate(partitions)) == list(range(64))
    assert set(partitions[0]) == set(range(3, 64, 4))


def test_probe_plan_skips_skewed_bit_partition(spark):
    rng = random.Random(0)
    table = code_table(
        {
            node: rng.getrandbits(42) << 22 | rng.choice([0, (1 << 22) - 1])
            for node in range(6000)
        }
    )
    plan = plan_probes(spark.createDataFrame(table), 3)
    entries = pa.Table.from_batches(plan.entries(table.to_batches()[0]))
    assert set(plan.partitions[0]) == set(range(22))
    assert set(entries.filter(entries["is_probe"])["key"].to_numpy() >> 32) == {1, 2}


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    rng = random.Random(2)
    text = random_text(rng, 3000)
    other_text = random_text(rng, 50)
    rows = [
        (3, text),
        (2, text + " end"),
        (9, text),
        (5, other_text),
        (5, other_text),
        (7, None),
        (8, ""),
        (None, text),
    ]
    docs = create_documents_df(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduped, "doc_id", "row"),
        [(2, "extra"), (5, "extra"), (7, "extra"), (None, "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(create_documents_df(spark, [])).count() == 0
