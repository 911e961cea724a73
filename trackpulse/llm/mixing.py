"""Mix sources to target weights by upsampling and downsampling their documents, using only native Spark functions.

Each source's sampling rate is its target word count divided by its actual word count. A document is emitted
``floor(rate)`` times, plus once more if a hash of its id falls below the rate's fractional part. Documents are
sampled independently, so the texts are not shuffled by source and reruns and task retries are deterministic.

A null text counts as zero words and a null source is treated as a regular source. A source with no words or no
positive weight gets rate 0. Rows with the same id get the same random draw; rows with a null id are hashed by text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.ordering import with_row_number
from trackpulse.operators.skew import lookup_join
from trackpulse.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default)))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``cycle`` weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weights = F.array(*[F.lit(float(weight)) for weight in cycle])
        numbered_df = with_row_number(sources_df, [F.asc_nulls_last("source")])
        return numbered_df.select(
            *sources_df.columns, weights[F.col("row_no") % len(cycle)].alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Source mixing configuration. ``budget`` is the output size as a multiple of the corpus size.

    Each target is capped at ``max_repeats`` times its source's size; the excess is redistributed by weight.
    If every source reaches its cap, the output is smaller than the budget.
    """

    weighting: WeightFunction
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_repeats < 0:
            raise ValueError("budget and max_repeats must not be negative")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def source_rates(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` in words, ``weight`` and sampling ``rate``."""
    sizes_df = docs.groupBy("source").agg(
        F.sum(word_count(F.col("text"))).alias("source_size")
    )
    sources_df = materialize(
        config.weighting(materialize(sizes_df, "source-sizes")), "source-weights"
    )
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    cap = size * float(config.max_repeats)
    target = F.least(
        cap, weight * _solve_words_per_weight(sources_df, weight, cap, config.budget)
    )
    return sources_df.withColumns(
        {"target": target, "rate": F.zeroifnull(F.try_divide(target, size))}
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document with ``doc_id``, ``size``, source statistics and the number of ``copies`` to emit."""
    size = word_count(F.col("row.text")).alias("size")
    return _with_copy_counts(docs, config).select(
        "row.doc_id", size, "source", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row of ``docs``, unchanged, the number of times given by ``plan_mix``."""
    return (
        _with_copy_counts(docs, config)
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("row.*")
    )


def _solve_words_per_weight(
    sources_df: DataFrame, weight: Column, cap: Column, budget: float
) -> float:
    """Compute the words per unit of weight by water-filling, redistributing the excess from capped sources.

    The estimate increases monotonically and each iteration is a one-row aggregate, so sources are never collected.
    """
    estimate = 0.0
    while True:
        is_capped = cap <= weight * estimate
        remaining_words = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_estimate = sources_df.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    doc_hash = F.xxhash64(
        F.lit(config.seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    uniform_draw = F.shiftrightunsigned(doc_hash, 11) / float(1 << 53)
    keyed_df = docs.select(
        join_key, uniform_draw.alias("draw"), F.struct("*").alias("row")
    )
    joined_df = lookup_join(
        keyed_df,
        source_rates(docs, config).select(join_key, "*"),
        ["key"],
        "left",
        ["draw"],
    )
    base_copies = F.floor("rate")
    return joined_df.withColumn(
        "copies",
        (base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("int")).cast(
            "int"
        ),
    )
