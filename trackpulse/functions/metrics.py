"""Engagement, trend and virality metrics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding the number of matches represented by each pre-aggregated row.
WEIGHT_COLUMN = "match_rows"


@dataclass(frozen=True)
class ViralityRule:
    """Engagement rate thresholds a video must exceed for each label, and the recency window for releases."""

    high_rate: float = 0.05
    medium_rate: float = 0.02
    recent_days: int = 30


def counter(text: Column) -> Column:
    """Cast an API counter string to bigint, defaulting to 0 if it is null or not a valid 64-bit integer."""
    return F.coalesce(text.try_cast("bigint"), F.lit(0))


def engagement_rate(
    likes: Column, favorites: Column, comments: Column, views: Column
) -> Column:
    """Return reactions per view. Zero views are treated as one, so the rate can exceed 1."""
    reactions = likes.cast("double") + favorites + comments
    return reactions / F.when(views == 0, 1).otherwise(views)


def trend_score(rate: Column) -> Column:
    """Return the engagement rate as a percentage, or 0 for a track with no matching video."""
    return F.coalesce(rate, F.lit(0.0)) * 100


def virality_potential(
    rate: Column,
    release_date: Column,
    run_date: date,
    rule: ViralityRule = ViralityRule(),
) -> Column:
    """Return ``High`` for recent or future releases above the high rate, ``Medium`` above the medium rate, else ``Low``."""
    return virality_label(rate, is_recent(release_date, run_date, rule), rule)


def is_recent(release_date: Column, run_date: date, rule: ViralityRule) -> Column:
    return release_date >= F.lit(run_date - timedelta(days=rule.recent_days))


def virality_label(rate: Column, recent: Column, rule: ViralityRule) -> Column:
    return (
        F.when((rate > rule.high_rate) & recent, "High")
        .when(rate > rule.medium_rate, "Medium")
        .otherwise("Low")
    )


def match_weight(matches_df: DataFrame) -> Column:
    """Return the number of matches per row: ``WEIGHT_COLUMN`` if present, otherwise 1."""
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in matches_df.columns else F.lit(1)


def match_mean(matches_df: DataFrame, value: Column) -> Column:
    """Return the weighted mean of ``value`` over individual or pre-aggregated matches, ignoring nulls."""
    weight = match_weight(matches_df)
    return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))
