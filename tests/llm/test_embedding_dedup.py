import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, reference_components
from tests.support import assert_same_rows, collect_rows
from trackpulse.llm.embedding_dedup import QuantisedVectors, link_embeddings
from trackpulse.llm.queries import embedding_groups

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def vectors(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def brute_force(rows, threshold=0.93):
    def is_valid(vector, label):
        return (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    def cosine_similarity(a, b):
        return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))

    edges = [
        (a[0], b[0])
        for a, b in combinations([row for row in rows if is_valid(*row[1:])], 2)
        if a[2] == b[2]
        and len(a[1]) == len(b[1])
        and cosine_similarity(a[1], b[1]) >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_components([row[0] for row in rows], edges)
    return [
        (node, degrees[node], component_id, node == component_id)
        for node, component_id in components.items()
    ]


def clustered_rows():
    """Generate clusters with cosine similarities around the threshold, exact duplicates and invalid vectors."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 24))
    noisy_vectors = [
        (centroids[i % 6] + rng.normal(size=24) * 0.3) * 10.0 ** rng.integers(-20, 20)
        for i in range(300)
    ]
    rows = [(vector.tolist(), int(rng.choice([0, 0, 1]))) for vector in noisy_vectors]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += (
        [rows[0]] * 40
        + [(vector, 0) for vector in invalid_vectors * 2]
        + [([1.0, 0.0], None)] * 2
    )
    rows += [([1.0, 0.0], 0), ([1.0, -0.0], 0), ([1.0, 0.0, 0.0], 0), ([1.0, 0.0], 1)]
    return [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)) - 9, rows, strict=True)
    ]


@pytest.mark.parametrize("size", [1, 3, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(size):
    rng = np.random.default_rng(size)
    for raw_vectors in (
        rng.normal(size=(200, size)),
        rng.standard_cauchy(size=(200, size)) * 1e200,
    ):
        quantised = QuantisedVectors.of(raw_vectors)
        slack = (
            quantised.upper_bounds(quantised) - quantised.vectors @ quantised.vectors.T
        )
        assert quantised.codes.dtype == np.int8
        assert 0 <= slack.min() and slack.max() < 0.2


def test_matches_brute_force(spark):
    rows = clustered_rows()
    assert_same_rows(link_embeddings(vectors(spark, rows)), brute_force(rows))


def test_matches_brute_force_when_label_is_split_into_tiles(spark, salting):
    rows = clustered_rows()
    assert_same_rows(
        link_embeddings(vectors(spark, rows), tile_rows=30), brute_force(rows)
    )


def test_handles_duplicate_rows_and_null_ids_without_grouping(spark):
    rows = [
        (2, [1.0, 0.1], 0),
        (2, [1.0, 0.1], 0),
        (1, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
        (3, [0.0, 1.0], 0),
    ]
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    assert_same_rows(link_embeddings(vectors(spark, rows), within=None), expected)


def test_handles_empty_input(spark):
    assert link_embeddings(vectors(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_rows(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    assert_same_rows(embedding_groups(spark, sample_dir), brute_force(rows))
