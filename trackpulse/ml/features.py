"""Train/holdout split and feature hashing.

Feature hashing needs no vocabulary, so model size is fixed regardless of the number of tags, words and channels.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.text import split_tags, words


def is_held_out(key: Column | str) -> Column:
    """Return whether a row is in the holdout set: 3 in 16 keys, reproducible across runs and tools."""
    return F.substring(F.md5(key), 1, 1).isin("0", "1", "2")


def feature_token(name: str, value: Column) -> Column:
    """Build a feature token such as ``year=2020``. A null value gets its own token."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def feature_tokens(name: str, values: Column) -> Column:
    """Build one feature token per array element. A null array produces no tokens."""
    return F.transform(
        F.coalesce(values, F.array()), lambda value: feature_token(name, value)
    )


def log2_bucket(value: Column | str) -> Column:
    """Bucket a long-tailed value on a log2 scale."""
    return F.floor(F.least(F.log2(F.greatest(value, F.lit(0)) + 1.0), F.lit(64.0)))


def video_tokens() -> dict[str, Column]:
    """Return token arrays for uploader-controlled video metadata, keyed by feature group."""
    return {
        "title": feature_tokens("title", words("video_title")),
        "tags": feature_tokens("tag", split_tags("tags")),
        "channel": F.array(feature_token("channel", F.col("channel_id"))),
        "duration": F.array(feature_token("duration", log2_bucket("duration_seconds"))),
    }


def with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add a ``features`` vector of hashed term frequencies computed from ``tokens``."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    ).transform(df)
