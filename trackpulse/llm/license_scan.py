"""Detect license text with n-gram matching and diagonal voting, using only native Spark functions.

Each word k-gram of a document is hashed and joined to its occurrences in the templates. Each hit votes for its
diagonal: the document position minus the template position. An exact copy puts all its votes on one diagonal. An
inserted or deleted word shifts the remaining votes to an adjacent diagonal, so nearby diagonals are merged. Each
merged span with enough votes is then verified by its word-level edit distance to the template.

Exact matches are confirmed from the votes alone. Verifying the other spans requires a second scan of the texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackpulse.llm.license_texts import NOTICES, PHRASES, LicenseTemplate
from trackpulse.sources.scratch import materialize

# Matches a word in lowercased text: a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Template size limits. The first caps the broadcast size; the second lets each word be encoded as one character.
MAX_TOTAL_WORDS = 1_000_000
MAX_TEMPLATE_WORDS = 50_000
_FIRST_SYMBOL = 0x100

# Composite key that distinguishes documents even when they share an id.
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]
# The document key plus the number of input rows with that key.
_COUNTED_DOCUMENT_COLUMNS = [*_DOCUMENT_COLUMNS, "copies"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASES + NOTICES,
    gram_words: int = 3,
    max_drift: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by start, for each input row.

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``label``, ``is_phrase`` and
    ``score``: 1 minus the word edits per template word. Among equally scoring spans, the shortest is returned.
    Every occurrence of a phrase is reported. Other templates must reach ``min_score``, allow up to ``max_drift``
    inserted or deleted words at any one position, and are dropped if they overlap a higher-scoring match.

    Null text is treated as empty. Duplicate rows and null ids are scanned like any other row.
    """
    if gram_words < 1 or max_drift < 0 or not 0 < min_score <= 1:
        raise ValueError("need gram_words >= 1, max_drift >= 0 and min_score in (0, 1]")
    entries = [
        _build_template_entry(template_id, template, gram_words, min_score)
        for template_id, template in enumerate(templates)
    ]
    if not 0 < sum(len(entry["words"]) for entry in entries) <= MAX_TOTAL_WORDS:
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TOTAL_WORDS} words"
        )
    catalogue = _build_catalogue(docs.sparkSession, entries)
    votes = _find_ngram_votes(
        docs, catalogue, sorted({entry["k"] for entry in entries})
    )
    spans = materialize(
        _classify_spans(_merge_diagonals(votes, max_drift), catalogue), "license-spans"
    )
    exact_matches = spans.select(*_COUNTED_DOCUMENT_COLUMNS, "match")
    return _select_best_matches(
        exact_matches.unionByName(
            _verify_spans(spans.filter("is_doubtful"), docs, catalogue, max_drift)
        )
    )


def _build_template_entry(
    template_id: int, template: LicenseTemplate, gram_words: int, min_score: float
) -> dict:
    """Tokenize a template into a catalogue entry. ``spelling`` encodes it with one symbol per distinct word."""
    words = re.findall(
        WORD_PATTERN,
        template.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    if not 0 < len(words) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"a template for {template.label} must hold between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    symbols = {
        word: chr(_FIRST_SYMBOL + position) for position, word in enumerate(words)
    }
    n_words = len(words)
    max_edits = (
        0
        if template.is_phrase
        else sum(n_matched / n_words >= min_score for n_matched in range(n_words))
    )
    return {
        "template": template_id,
        "label": template.label,
        "is_phrase": template.is_phrase,
        # Keep k small enough that the allowed edits leave at least one k-gram intact.
        "k": min(gram_words, n_words // (max_edits + 1)),
        "max_edits": max_edits,
        "words": words,
        "spelling": "".join(symbols[word] for word in words),
    }


def _build_catalogue(spark: SparkSession, entries: list[dict]) -> DataFrame:
    fields = "template int, label string, is_phrase boolean, k int, max_edits int, words array<string>, spelling string"
    parsed = F.from_json(F.lit(json.dumps(entries)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _select_hashed_texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )


def _hash_ngrams(
    df: DataFrame, passthrough_columns: Sequence[str], lengths: list[int]
) -> DataFrame:
    """Hash the n-gram of each ``length`` at each ``position`` of ``words``. An empty array yields a null position."""
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"w{shift}")
        for shift in range(lengths[-1])
    ]
    ngrams = df.select(
        *passthrough_columns,
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run"),
    )
    hashes = [
        F.when(
            F.col("length") == length,
            F.xxhash64("length", *[f"run.w{shift}" for shift in range(length)]),
        )
        for length in lengths
    ]
    ngrams_by_length = ngrams.withColumn("length", F.explode(F.lit(lengths)))
    return ngrams_by_length.select(
        *passthrough_columns, "position", "length", F.coalesce(*hashes).alias("gram")
    )


def _find_ngram_votes(
    docs: DataFrame, catalogue: DataFrame, lengths: list[int]
) -> DataFrame:
    """Join document n-grams to template n-grams, keeping at least one row for every document."""
    template_index = (
        _hash_ngrams(
            catalogue.withColumn("size", F.size("words")),
            ["template", "is_phrase", "k", "size"],
            lengths,
        )
        .filter(
            (F.col("length") == F.col("k"))
            & (F.col("position") + F.col("k") <= F.col("size"))
        )
        .select("gram", "template", "is_phrase", F.col("position").alias("offset"))
    )
    tokenized = _select_hashed_texts(docs).select(
        "doc_id", "text_hash", _extract_words().alias("words")
    )
    is_first_ngram = (F.zeroifnull("position") == 0) & (F.col("length") == lengths[0])
    return (
        _hash_ngrams(
            tokenized.withColumn("n_words", F.size("words").cast("long")),
            _DOCUMENT_COLUMNS,
            lengths,
        )
        .join(F.broadcast(template_index), "gram", "left")
        .filter(F.col("template").isNotNull() | is_first_ngram)
        .select(*_DOCUMENT_COLUMNS, "template", "is_phrase", "position", "offset")
        .repartition(*_DOCUMENT_COLUMNS)
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Group ``votes`` into bands of nearby diagonals. Diagonals of a phrase are never merged."""
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(
        "diagonal"
    )
    is_band_start = F.col("is_phrase") | (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_drift
    )
    distinct_votes = F.collect_set(F.struct("position", "offset"))
    # Every vote appears once per identical input row, so this ratio is the number of such rows.
    n_copies = (F.count("*") / F.size(distinct_votes)).cast("int")
    return (
        votes.groupBy(*_DOCUMENT_COLUMNS, "template", "is_phrase", diagonal)
        .agg(distinct_votes.alias("votes"), n_copies.alias("copies"))
        .withColumn("opens_band", is_band_start)
        .withColumn("band", F.count_if("opens_band").over(diagonal_window))
        .groupBy(*_COUNTED_DOCUMENT_COLUMNS, "template", "band")
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
    )


def _match_struct(start: Column, length: Column, edits: Column | int) -> Column:
    template_length = F.size("words")
    bounds = start.cast("long").alias("start"), (start + length).cast("long").alias(
        "end"
    )
    return F.struct(
        *bounds,
        "label",
        "is_phrase",
        ((template_length - edits) / template_length).alias("score"),
    )


def _classify_spans(spans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each span's ``low`` and ``high`` diagonal and classify it.

    ``match`` is set for exact matches. ``is_doubtful`` flags spans that need edit distance verification.
    """
    diagonals = F.transform("votes", lambda vote: vote["position"] - vote["offset"])
    n_missing = (
        F.size("words") - F.col("k") + 1 - F.size(F.array_distinct("votes.offset"))
    )
    is_exact = (n_missing == 0) & (F.col("low") == F.col("high"))
    match = F.when(is_exact, _match_struct(F.col("low"), F.size("words"), 0))
    # One edit changes at most k of the k-grams.
    needs_verification = ~is_exact & (n_missing <= F.col("k") * F.col("max_edits"))
    return (
        spans.join(F.broadcast(catalogue), "template", "left")
        .withColumns({"low": F.array_min(diagonals), "high": F.array_max(diagonals)})
        .select(
            *_COUNTED_DOCUMENT_COLUMNS,
            "template",
            "low",
            "high",
            match.alias("match"),
            needs_verification.alias("is_doubtful"),
        )
    )


def _verify_spans(
    spans: DataFrame, docs: DataFrame, catalogue: DataFrame, max_drift: int
) -> DataFrame:
    """Verify spans by Levenshtein distance, after encoding the surrounding words with the template's symbols.

    ``match`` is null for spans that fail verification.
    """
    spans_by_doc = spans.groupBy(*_COUNTED_DOCUMENT_COLUMNS).agg(
        F.collect_list(F.struct("template", "low", "high")).alias("spans")
    )
    candidates = materialize(spans_by_doc, "doubtful-spans")
    texts = _select_hashed_texts(docs).toDF("own_id", "own_hash", "text")
    join_condition = F.col("doc_id").eqNullSafe(F.col("own_id")) & (
        F.col("text_hash") == F.col("own_hash")
    )

    template_length = F.size("words")
    context_start = F.col("first")
    band_width = F.col("high") - F.col("low")
    drift = F.least("max_edits", F.lit(max_drift))
    context_words = F.slice(
        "own_words",
        context_start + 1,
        F.col("high") + template_length + drift - context_start,
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("high") + drift - context_start, F.lit(0))
    )
    max_length_diff = F.least("max_edits", band_width + 2 * drift)

    def encode_word(word: Column) -> Column:
        return F.substring(
            F.concat(F.lit("?"), "spelling"),
            F.array_position("words", word).cast("int") + 1,
            1,
        )

    def find_best_alignment(start: Column) -> Column:
        def score_alignment(length: Column) -> Column:
            substring = F.substring("spelled", start + 1, length)
            edits = F.levenshtein(substring, "spelling")
            return F.struct(
                edits.alias("edits"),
                F.length(substring).alias("length"),
                (context_start + start).alias("start"),
            )

        return F.array_min(
            F.transform(
                F.sequence(
                    template_length - max_length_diff, template_length + max_length_diff
                ),
                score_alignment,
            )
        )

    match = F.when(
        F.col("edits") <= F.col("max_edits"),
        _match_struct(*map(F.col, ("start", "length", "edits"))),
    )
    return (
        texts.join(candidates, join_condition)
        .select(
            *_COUNTED_DOCUMENT_COLUMNS, "spans", _extract_words().alias("own_words")
        )
        .select(*_COUNTED_DOCUMENT_COLUMNS, "own_words", F.inline("spans"))
        .join(F.broadcast(catalogue), "template")
        .withColumn("first", F.greatest(F.col("low") - drift, F.lit(0)))
        .withColumn(
            "spelled", F.array_join(F.transform(context_words, encode_word), "")
        )
        .select(
            "*",
            F.inline(F.array(F.array_min(F.transform(starts, find_best_alignment)))),
        )
        .select(*_COUNTED_DOCUMENT_COLUMNS, match.alias("match"))
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Collect each document's matches, keeping the highest-scoring ones in each group of overlapping matches."""
    partition_columns = [*_DOCUMENT_COLUMNS, "match.is_phrase"]
    match_window = Window.partitionBy(*partition_columns).orderBy("match")
    max_previous_end = F.max("match.end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        verified.withColumn("opens_stretch", F.col("match.start") >= max_previous_end)
        .withColumn("stretch", F.count_if("opens_stretch").over(match_window))
        .withColumn(
            "best",
            F.max("match.score").over(
                Window.partitionBy(*partition_columns, "stretch")
            ),
        )
        .groupBy(*_COUNTED_DOCUMENT_COLUMNS)
        .agg(
            F.collect_set(
                F.when(F.col("match.score") == F.col("best"), F.col("match"))
            ).alias("matches")
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_words", F.sort_array("matches").alias("matches"))
    )
