"""Change data capture (CDC) for the raw tables by landing day, computed for any number of days at once.

Every row that a merge could select is a *candidate*. It is valid from ``since``, the day by which all of its source
responses have landed. Some candidates expire on ``until`` (exclusive): a late-arriving page can supersede another,
and an album can leave the chart. A key's row on a given day is its highest-priority valid candidate, so it can
change only at the start or end of a validity interval.

Days are counted from the Unix epoch. Candidates are first deduplicated by key and validity interval, so a key has
at most one per pair of days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.functions.origin import fetched_origin
from trackpulse.functions.temporal import utc_date
from trackpulse.operators.merge import keep_first, keep_last, union_tables
from trackpulse.operators.skew import HotKeys, KeySources, lookup_join
from trackpulse.plans import deezer, spotify, youtube
from trackpulse.sources.responses import RESPONSE_ID
from trackpulse.sources.schemas import RAW_TABLES
from trackpulse.sources.search_cache import SEARCH_CACHE

ALWAYS, FOREVER = -(1 << 31), (1 << 31) - 1
_VALIDITY_COLUMNS = ["since", "until"]

# Maps each record type extracted from the responses to its platform and parser.
PARSERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "deezer_charts": ("deezer", deezer.flatten_chart_tracks),
    "listings": ("deezer", deezer.genre_listings),
    "top_tracks": ("deezer", deezer.artist_top_tracks),
    "album_tracks": ("deezer", deezer.requested_album_tracks),
    "spotify_search": ("spotify", spotify.flatten_album_search),
    "pages": ("spotify", spotify.album_pages),
    SEARCH_CACHE: ("youtube", youtube.flatten_video_search),
    "youtube_videos": ("youtube", youtube.video_fetches),
}


def parse_responses(responses: DataFrame, record_type: str) -> DataFrame:
    """Parse responses with one of ``PARSERS``, adding each row's landing day as ``since``."""
    # Parsers pass run_id through unchanged, so nesting the landing day in it avoids a join afterwards.
    run_with_day = F.struct("run_id", F.unix_date(utc_date("landed_at")).alias("since"))
    parsed = PARSERS[record_type][1](responses.withColumn("run_id", run_with_day))
    return parsed.select(
        "run_id.*", *[name for name in parsed.columns if name != "run_id"]
    )


def open_ended_candidates(df: DataFrame, table_name: str, origin: Column) -> DataFrame:
    """Convert a table's rows to candidates that never expire."""
    return df.select(
        *RAW_TABLES[table_name].names,
        origin.alias("origin"),
        "since",
        F.lit(FOREVER).alias("until"),
    )


def genre_candidates(listings: DataFrame, top_tracks: DataFrame) -> DataFrame:
    """Build genre track candidates, valid once both the top track and its genre listing have landed."""
    latest = keep_last(
        listings, [*deezer.RUN_ARTIST_KEYS, "since"], ["genre_request_no", "artist_pos"]
    )
    joined = lookup_join(
        top_tracks,
        latest.withColumnRenamed("since", "listed"),
        deezer.RUN_ARTIST_KEYS,
        "inner",
        ["id"],
    )
    with_validity = joined.withColumn("since", F.greatest("since", "listed"))
    return open_ended_candidates(
        with_validity,
        "deezer_genres",
        fetched_origin(*deezer.GENRE_TRACK_POSITION_COLUMNS),
    )


def album_candidates(album_tracks: DataFrame, chart_history: DataFrame) -> DataFrame:
    """Build album track candidates, valid while any chart row references the album."""
    charted = chart_history.select(
        F.col("row.album").alias("request_key"),
        F.col("since").alias("charted"),
        "until",
    )
    return (
        lookup_join(album_tracks, charted.distinct(), ["request_key"], "inner", ["id"])
        .withColumn("since", F.greatest("since", "charted"))
        .filter(F.col("since") < F.col("until"))
        .select(
            *RAW_TABLES["deezer_albums"].names,
            fetched_origin(*RESPONSE_ID, "pos"),
            *_VALIDITY_COLUMNS,
        )
    )


def track_candidates(search_hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Build track candidates, recomputing each album per interval between landing days of its searches or pages."""
    next_landing_day = F.lead("since", 1, FOREVER).over(
        Window.partitionBy(*spotify.RUN_ALBUM_KEYS).orderBy("since")
    )
    search_hits = keep_first(
        search_hits, [*spotify.RUN_ALBUM_KEYS, "since"], ["request_no", "album_pos"]
    )
    pages = keep_first(
        pages, [*spotify.RUN_ALBUM_KEYS, "page", "since"], ["page_request_no"]
    )
    landing_days = (
        search_hits.select(*spotify.RUN_ALBUM_KEYS, "since")
        .union(pages.select(*spotify.RUN_ALBUM_KEYS, "since"))
        .distinct()
    )
    interval = F.struct("album_id", "since", next_landing_day.alias("until"))
    intervals = landing_days.select(*spotify.RUN_ALBUM_KEYS, interval.alias("span"))

    def join_intervals(df: DataFrame) -> DataFrame:
        landed = df.join(intervals, spotify.RUN_ALBUM_KEYS).filter(
            F.col("since") <= F.col("span.since")
        )
        return landed.withColumn("album_id", F.col("span")).drop("span", "since")

    joined = spotify.join_first_search_result(
        join_intervals(search_hits), join_intervals(pages)
    )
    return spotify.incoming_tracks(
        joined.withColumns(
            {name: F.col("album_id")[name] for name in _VALIDITY_COLUMNS}
        ),
        _VALIDITY_COLUMNS,
    )


def build_state_history(
    candidates: DataFrame, key_sources: KeySources = (), *, last_wins: bool
) -> DataFrame:
    """Return each key's ``row`` (null if absent) and ``previous`` row for every validity interval.

    The key is the first column of ``candidates``, and ``origin`` determines precedence. Candidates are shuffled once,
    by key; only hot keys are deduplicated beforehand. If given, ``key_sources`` are sampled instead of the
    candidates to detect hot keys.
    """
    key = candidates.columns[0]
    row = F.struct(
        *[name for name in candidates.columns if name not in _VALIDITY_COLUMNS]
    )
    by_priority = F.sort_array(
        F.collect_list(F.struct("origin", *_VALIDITY_COLUMNS, row.alias("row"))),
        asc=not last_wins,
    )
    boundary_days = F.sort_array(
        F.array_remove(F.array_union("candidates.since", "candidates.until"), FOREVER)
    )

    def get_row_as_of(day: Column) -> Column:
        return F.get(
            F.filter("candidates", lambda x: (x["since"] <= day) & (day < x["until"])),
            0,
        )["row"]

    def build_state(day: Column, index: Column) -> Column:
        return F.struct(
            day.alias("since"),
            F.coalesce(F.get("days", index + 1), F.lit(FOREVER)).alias("until"),
            F.get("rows", index).alias("row"),
            F.get("rows", index - 1).alias("previous"),
        )

    deduplicate = keep_last if last_wins else keep_first
    if (grid := HotKeys.find([key], key_sources or [candidates]).grid) is not None:
        hot_hashes = F.broadcast(grid.select(F.xxhash64(key).alias("_hot")))
        non_skewed, skewed = (
            candidates.join(hot_hashes, F.xxhash64(key) == F.col("_hot"), how)
            for how in ("anti", "semi")
        )
        candidates = union_tables(
            non_skewed, deduplicate(skewed, [key, *_VALIDITY_COLUMNS])
        )
    return (
        deduplicate(candidates.repartition(key), [key, *_VALIDITY_COLUMNS])
        .groupBy(key)
        .agg(by_priority.alias("candidates"))
        .withColumn("days", boundary_days)
        .withColumn("rows", F.transform("days", get_row_as_of))
        .select(F.inline(F.transform("days", build_state)))
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Return the table snapshot as of the latest landing day."""
    return history.filter(
        (F.col("until") == FOREVER) & F.col("row").isNotNull()
    ).select("row.*")


def changes(history: DataFrame, table_name: str) -> DataFrame:
    """Return an insert, update or delete record for each landing day and key that differs from the previous day."""
    row, previous = F.col("row"), F.col("previous")
    key, *value_cols = [
        name for name in history.schema["row"].dataType.names if name != "origin"
    ]
    changed_cols = F.concat_ws(
        ",",
        *[
            F.when(~row[name].eqNullSafe(previous[name]), name)
            for name in sorted(value_cols)
        ],
    )
    change_type = (
        F.when(row.isNull(), F.when(previous.isNotNull(), "delete"))
        .when(previous.isNull(), "insert")
        .when(changed_cols != "", "update")
    )
    return history.filter((F.col("since") > ALWAYS) & change_type.isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        F.date_from_unix_date("since").alias("landed_day"),
        F.coalesce(row[key], previous[key]).cast("string").alias("row_key"),
        change_type.alias("change_type"),
        F.when(change_type == "update", changed_cols).alias("changed_columns"),
    )
