"""Cluster artists into marketing segments by catalogue size and trend score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.sources.scratch import materialize

Point = tuple[float, float]


def segment_artists(
    artists: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each artist in the gold table a k-means ``segment``, numbered by ascending catalogue size.

    Both features are long-tailed, so they are log-transformed and standardised. No segment is empty
    unless there are fewer distinct points than segments.
    """
    columns = ["artist_name", "track_count", "avg_trend_score"]
    scaled = _standardise_features(materialize(artists.select(columns), "artists"))
    points = materialize(
        scaled.groupBy("x", "y").agg(F.count("*").alias("artists")), "points"
    )
    centres = [tuple(point) for point in points.select("x", "y").take(num_segments + 1)]
    if len(centres) > num_segments:
        centres = _replace_empty_clusters(
            points, _fit_k_means(points, num_segments, seed), num_segments
        )
    segment = _nearest_centre(sorted(centres))["segment"] if centres else F.lit(0)
    return scaled.select(*columns, segment.alias("segment"))


def _standardise_features(artists: DataFrame) -> DataFrame:
    features = {
        "x": F.log1p("track_count"),
        "y": F.log1p(F.greatest("avg_trend_score", F.lit(0.0))),
    }
    stats = artists.agg(
        *[
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in features.values()
        ]
    ).first()
    return artists.withColumns(
        {
            name: (feature - mean) / stddev if stddev else F.lit(0.0)
            for (name, feature), (mean, stddev) in zip(
                features.items(), stats, strict=True
            )
        }
    )


def _fit_k_means(points: DataFrame, num_segments: int, seed: int) -> list[Point]:
    vectors = points.select(
        array_to_vector(F.array("x", "y")).alias("features"), "artists"
    )
    model = KMeans(k=num_segments, seed=seed, weightCol="artists", tol=1e-2).fit(
        vectors
    )
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _replace_empty_clusters(
    points: DataFrame, centres: list[Point], num_segments: int
) -> list[Point]:
    """Reseed each empty cluster at the point farthest from any centre, so it contains at least that point."""
    while True:
        centres = sorted(centres)
        nearest = _nearest_centre(centres)
        non_empty_segments, farthest = points.agg(
            F.collect_set(nearest["segment"]),
            F.max(F.struct(nearest["distance"], "x", "y")),
        ).first()
        if len(non_empty_segments) == num_segments:
            return centres
        centres = [
            *(centres[segment] for segment in non_empty_segments),
            (farthest.x, farthest.y),
        ]


def _nearest_centre(centres: Sequence[Point]) -> Column:
    candidates = [
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, (x, y) in enumerate(centres)
    ]
    return F.array_min(F.array(candidates))
