"""Near-duplicate detection for embeddings by exact cosine similarity, prefiltered with int8 dot products.

Identical vectors are deduplicated first. Each group's distinct vectors are split into tiles, and each tile multiplies
the int8 codes of its unit vectors. If x = x' + e and y = y' + f, where x' and y' are the quantised vectors, then

    x.y = x'.y' + e.y + x'.f <= x'.y' + |e| + |f| + |e||f|.

Only pairs whose upper bound reaches the threshold are recomputed in double precision, so there are no false
negatives. A tile returns one row per linked vector rather than per pair. Exact comparison is quadratic in a group's
number of distinct vectors; a large group is distributed over as many tasks as it has tiles.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.components import UnionFind, components
from trackpulse.llm.tiles import TileBatch, map_tiles, with_grid
from trackpulse.operators.skew import lookup_join
from trackpulse.sources.scratch import materialize

_MAX_CODE = 127
# Allows for single-precision rounding error in the upper bound itself.
_ROUNDING_TOLERANCE = 1e-5
_COMPONENTS_PER_BATCH = 1 << 20


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    tile_rows: int = 2048,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Two rows are linked if their cosine similarity is at least ``threshold`` and they have the same non-null value in
    the ``within`` column; pass None to compare all rows. ``component_id`` is the smallest id in the connected
    component, and the row with that id is kept.

    Rows with a null id are never linked, nor are vectors that are null, empty, all zeros or contain a null or
    non-finite element. Vectors of different dimensions are not linked. Rows that share an id form one graph node,
    but are counted separately in ``n_links``.
    """
    if not -1 <= threshold <= 1 or tile_rows < 1:
        raise ValueError("need a threshold from -1 to 1 and tile_rows >= 1")
    vector = F.col("embedding")
    group = F.col(within) if within else F.lit(0)
    is_valid = (
        F.col("vec_id").isNotNull()
        & group.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.when(
        is_valid,
        F.unhex(F.sha2(F.to_json(F.struct(group.alias("group"), vector)), 256)),
    )
    hashed = vectors.select(
        F.col("vec_id").cast("long"),
        digest.alias("digest"),
        group.alias("group"),
        vector,
    )
    distinct = materialize(
        hashed.filter(F.col("digest").isNotNull())
        .groupBy("digest", "group", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )

    # Hashed keys can collide, so each tile rechecks the full group key.
    group_key = F.to_json(F.struct("group", F.size(vector).alias("size")))
    roles = [F.lit(True).alias(role) for role in ("is_index", "is_probe")]
    entries = distinct.select(
        "*", group_key.alias("kind"), F.xxhash64(group_key).alias("key"), *roles
    ).drop("group")
    links = map_tiles(
        with_grid(entries, tile_rows, "node"),
        F.xxhash64("digest"),
        partial(_link_tiles, threshold=threshold),
        "digest binary, a long, b long, links long",
        symmetric=True,
    )
    links = materialize(links, "vector-links")

    summary = (
        distinct.join(
            links.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left"
        )
        .join(
            components(links.filter(F.col("a") != F.col("b")).select("a", "b")),
            "node",
            "left",
        )
        .select(
            "digest",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    return lookup_join(
        hashed.select("vec_id", "digest"), summary, ["digest"], "left", ["vec_id"]
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


class QuantisedVectors(NamedTuple):
    """Unit ``vectors`` approximated by int8 ``codes`` times ``scales``; ``errors`` holds each residual's L2 norm."""

    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        # Scale by the maximum absolute value first to avoid overflow when computing the norm.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.linalg.norm(scaled, axis=1)
        codes = np.rint(scaled * _MAX_CODE).astype(np.int8)
        scales = 1 / (_MAX_CODE * norms)
        unit_vectors = scaled / norms[:, None]
        return cls(
            unit_vectors,
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def upper_bounds(self, other: QuantisedVectors) -> np.ndarray:
        """Return pairwise upper bounds on the cosine similarity between these vectors and ``other``."""
        # Dot products of codes are integers, which floating-point BLAS computes exactly up to this size.
        exact_dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
        )
        bounds = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        bounds *= self.scales.astype(exact_dtype)[:, None]
        bounds *= other.scales.astype(exact_dtype)
        bounds += (self.errors * (1 + other.errors.max()) + _ROUNDING_TOLERANCE).astype(
            exact_dtype
        )[:, None]
        bounds += other.errors.astype(exact_dtype)
        return bounds


def _link_tiles(tiles: TileBatch, threshold: float) -> pa.Table:
    groups = (
        tile.filter(pc.equal(tile["kind"], group_key))
        for tile in tiles
        for group_key in tile["kind"].unique()
    )
    return pa.concat_tables(_link_tile(group, threshold) for group in groups)


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = (
        tile["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(tile), -1)
    )
    indexed, probes = (
        tile[role].to_numpy().nonzero()[0] for role in ("is_index", "is_probe")
    )
    forest = UnionFind(nodes)
    links = np.zeros(len(tile), np.int64)
    if len(indexed) and len(probes):
        left = QuantisedVectors.of(vectors[indexed])
        right = QuantisedVectors.of(vectors[probes])
        is_candidate = left.upper_bounds(right) >= threshold
        is_diagonal = tile["index_group"][0] == tile["probe_group"][0]
        left_indices, right_indices = (
            np.triu(is_candidate, 1) if is_diagonal else is_candidate
        ).nonzero()
        batch_size = _COMPONENTS_PER_BATCH // vectors.shape[1] + 1
        for start in range(0, len(left_indices), batch_size):
            i = left_indices[start : start + batch_size]
            j = right_indices[start : start + batch_size]
            is_match = (
                np.einsum("pd,pd->p", left.vectors[i], right.vectors[j]) >= threshold
            )
            a, b = indexed[i[is_match]], probes[j[is_match]]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            forest.link(a, b)
    return pa.table(
        {"digest": tile["digest"], "a": nodes, "b": forest.roots(), "links": links}
    ).filter(links > 0)
