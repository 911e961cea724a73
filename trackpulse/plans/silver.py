"""Silver layer: match tracks across platforms, join them to videos and score the matches.

This layer does not deduplicate. A track appears once per combination of matching source rows and video, and the
gold layer averages over those rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.functions.evaluation import evaluate_once
from trackpulse.functions.metrics import ViralityRule, trend_score, virality_potential
from trackpulse.operators.merge import union_tables
from trackpulse.operators.sieve import BloomFilter, is_costly_to_shuffle
from trackpulse.operators.sizes import broadcast_limit, source_bytes
from trackpulse.operators.skew import (
    HotKeys,
    KeySample,
    is_large_input,
    get_shuffle_partitions,
)
from trackpulse.plans.bronze import Bronze
from trackpulse.sources.scratch import materialize

# Platforms share no ids, so songs are keyed by normalised title and artist.
SONG_KEYS = ["track_title", "artist_name"]
TRACK_COLUMNS = [
    "track_id",
    *SONG_KEYS,
    "album_name",
    "release_date",
    "duration_seconds",
]

# A video on the artist's channel matches a track if published at most this many days after the track's release.
CHANNEL_TOLERANCE_DAYS = 7

_MIN_JOIN_PARTITIONS = 8
_ALBUM_KEYS = ["album_name", "artist_name"]
_MATCH_KEYS = ["track_id", *SONG_KEYS, "video_id"]
_CATALOGUE, _CHART, _GENRE_LIST, _ALBUM_SEARCH = range(4)
_IS_PARTITIONED_BY_ARTIST = "_is_dealt_by_artist"


@dataclass(frozen=True)
class JunkRule:
    """Literal substrings that identify a catalogue entry as junk."""

    title_fragments: tuple[str, ...] = ("drop t",)
    title_prefixes: tuple[str, ...] = ("$",)
    artist_fragments: tuple[str, ...] = ("electronic",)


@dataclass(frozen=True)
class VideoJoinSide:
    """The video side of the track-video join, with the skewed title and artist keys in ``hot``.

    Use ``named`` when the genre is not needed. ``hot`` is empty if the video files fit the broadcast threshold.
    """

    with_genre: DataFrame
    named: DataFrame
    hot: dict[str, HotKeys]

    @classmethod
    def of(cls, bronze: Bronze) -> VideoJoinSide:
        videos = bronze.videos_with_genre
        base_videos = bronze.videos
        if is_costly_to_shuffle(videos):
            # Materialize once so that each join does not reshuffle the videos to look up their genres.
            required_cols = [
                "video_id",
                "video_title",
                "channel_title",
                "published_at",
                "engagement_rate",
                "genre",
            ]
            videos = base_videos = materialize(videos.select(required_cols), "videos")
        if source_bytes(bronze.videos_with_genre) <= broadcast_limit(
            videos.sparkSession
        ):
            return cls(videos, base_videos, {})
        video_keys = [KeySample(_video_join_keys(base_videos), SONG_KEYS, shared=True)]
        join_specs = [([key], bronze.track_keys, video_keys) for key in SONG_KEYS]
        hot_titles, hot_artists = HotKeys.find_all(join_specs, however_small=True)
        hot_artist_ranges = hot_artists.in_ranges("release_date", bronze.track_keys[0])
        return cls(
            videos,
            base_videos,
            {"track_title": hot_titles, "artist_name": hot_artist_ranges},
        )


def platform_tracks(bronze: Bronze) -> list[DataFrame]:
    """Return the catalogue, chart and genre tracks with common column names, in source priority order."""
    common_cols = [*SONG_KEYS, "album_name", "duration_seconds"]
    chart_id = F.col("deezer_chart_id")
    return [
        bronze.catalogue.select(TRACK_COLUMNS),
        bronze.charts.select(
            chart_id.cast("string").alias("track_id"),
            *common_cols,
            chart_id.isNotNull().cast("int").alias("is_on_deezer_charts"),
        ),
        bronze.genre_tracks.select(
            F.col("deezer_genre_id").cast("string").alias("track_id"), *common_cols
        ),
    ]


def platform_songs(bronze: Bronze) -> DataFrame:
    """Return track titles and artists from all platforms: the same songs as ``unified_tracks``, without the joins."""
    return _filter_titled_tracks(
        union_tables(*[tracks.select(SONG_KEYS) for tracks in platform_tracks(bronze)])
    )


def match_songs(
    preferred: DataFrame, other: DataFrame, hot_songs: HotKeys | None = None
) -> DataFrame:
    """Full outer join tracks on the song keys, filling nulls in ``preferred`` from ``other``."""
    common_cols = [
        name
        for name in other.columns
        if name in preferred.columns and name not in SONG_KEYS
    ]
    fallbacks = {name: f"fallback_{name}" for name in common_cols}
    hot_songs = hot_songs or HotKeys.find(SONG_KEYS, [preferred], [other])
    joined = hot_songs.join(
        preferred, other.withColumnsRenamed(fallbacks), "full", ["album_name"]
    )
    coalesced_cols = {
        name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()
    }
    return joined.withColumns(coalesced_cols).drop(*fallbacks.values())


def attach_album_dates(
    tracks: DataFrame, albums: DataFrame, hot_albums: HotKeys | None = None
) -> DataFrame:
    """Fill missing release dates from albums by the same artist whose search query matches the track's album name.

    A track produces one row per matching album.
    """
    album_dates = _album_dates(albums)
    hot_albums = hot_albums or HotKeys.find(_ALBUM_KEYS, [tracks], [album_dates])
    joined = hot_albums.join(tracks, album_dates, "left", ["track_title", "album_date"])
    return joined.withColumn(
        "release_date", F.coalesce("release_date", "album_date")
    ).select(tracks.columns)


def unified_tracks(bronze: Bronze, side: VideoJoinSide | None = None) -> DataFrame:
    """Merge tracks from all platforms, adding fallback release dates and a 0/1 chart flag.

    If ``side`` is given, an extra flag column tells ``match_videos`` which rows are already partitioned by artist.
    The flag is always false for artists that are hot keys in the video join.
    """
    catalogue, charts, genre_tracks = platform_tracks(bronze)
    tables = [catalogue, _filter_titled_tracks(charts), genre_tracks, bronze.albums]
    if not _has_many_tracks(bronze):
        tracks = _unify_by_joins(bronze, *tables)
    elif (hot_artists := _find_hot_artists(bronze, side)) is None:
        tracks = _unify_by_artist(*tables)
    else:
        skewed, non_skewed = zip(
            *[_split_by_artist(table, hot_artists) for table in tables], strict=True
        )
        tracks = union_tables(
            _unify_by_artist(*non_skewed), _unify_by_joins(bronze, *skewed)
        )
    charted = F.coalesce("is_on_deezer_charts", F.lit(0)).alias("is_on_deezer_charts")
    return tracks.select(
        *TRACK_COLUMNS, charted, *([_IS_PARTITIONED_BY_ARTIST] if side else [])
    )


def first_matching_release(
    published_at: Column, slack_days: int = CHANNEL_TOLERANCE_DAYS
) -> Column:
    """Return the earliest release date that a video on the artist's channel can match.

    The cutoff is 00:00 on the last day of the tolerance window, so any later timestamp rounds up to the next day.
    """
    day_before_cutoff = (published_at - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    return F.date_add(day_before_cutoff, 1 - slack_days)


def match_videos(
    tracks: DataFrame,
    bronze: Bronze,
    slack_days: int = CHANNEL_TOLERANCE_DAYS,
    side: VideoJoinSide | None = None,
) -> DataFrame:
    """Join each unified track to videos that share its title or are on its artist's channel by the cutoff date.

    Adds ``video_id``, ``youtube_engagement_rate`` and ``youtube_genre``, which are null for unmatched tracks.
    If given, ``side`` must be the one passed to ``unified_tracks``.

    Joining on the ``OR`` condition would compare every track with every video, so it is split into two equi-joins
    with disjoint results: channel matches whose titles differ, and title matches. The latter is a left join
    whose unmatched rows are kept only if the track has no channel match either.
    """
    video_cols = ["video_id", "youtube_engagement_rate", "youtube_genre"]
    artist_key = F.col("channel_title").alias("artist_name")
    title_key = F.col("video_title").alias("track_title")
    if side is None:
        tracks = tracks.drop(_IS_PARTITIONED_BY_ARTIST)
        side = VideoJoinSide.of(bronze)
    videos, base_videos = side.with_genre, side.named
    tracks, join_strategy = _choose_join_strategy(tracks, bronze, side)

    first_release = first_matching_release(F.col("published_at"), slack_days)
    videos = videos.withColumnsRenamed(
        {"engagement_rate": "youtube_engagement_rate", "genre": "youtube_genre"}
    )
    channel_videos = videos.select(
        artist_key, "video_title", first_release.alias("first_release"), *video_cols
    )
    channels = base_videos.groupBy(artist_key).agg(
        F.min(first_release).alias("first_release")
    )
    has_video = F.col("video_id").isNotNull().alias("has_title_match")
    title_videos = videos.select(
        evaluate_once(F.col("video_title")).alias("track_title"), has_video, *video_cols
    )

    is_same_title = F.coalesce(
        F.col("track_title") == F.col("video_title"), F.lit(False)
    )
    channel_matches = join_strategy.in_time(tracks, channel_videos).filter(
        ~is_same_title
    )
    joined_by_title = join_strategy.by_title(tracks, channels, title_videos)
    title_matches_or_unmatched = joined_by_title.filter(
        F.col("has_title_match") | ~_is_in_release_window()
    )
    output_cols = [*tracks.drop(_IS_PARTITIONED_BY_ARTIST).columns, *video_cols]
    return channel_matches.select(output_cols).union(
        title_matches_or_unmatched.select(output_cols)
    )


def track_video_matches(bronze: Bronze) -> DataFrame:
    """Left join all unified tracks, including junk, to their matching videos."""
    side = VideoJoinSide.of(bronze)
    return match_videos(unified_tracks(bronze, side), bronze, side=side)


def drop_junk_tracks(tracks: DataFrame, rule: JunkRule = JunkRule()) -> DataFrame:
    """Drop tracks that have a null artist or match the junk rule."""
    title = F.col("track_title")
    artist = F.col("artist_name")
    junk_conditions = [
        *map(title.contains, rule.title_fragments),
        *map(title.startswith, rule.title_prefixes),
        *map(artist.contains, rule.artist_fragments),
    ]
    is_valid = artist.isNotNull()
    for condition in junk_conditions:
        is_valid &= ~condition
    return tracks.filter(is_valid)


def score_matches(
    matches: DataFrame, analysis_date: date, rule: ViralityRule = ViralityRule()
) -> DataFrame:
    """Select the silver columns, adding each match's trend score and virality label as of ``analysis_date``."""
    rate = F.col("youtube_engagement_rate")
    return matches.select(
        *TRACK_COLUMNS,
        rate,
        "youtube_genre",
        trend_score(rate).alias("trend_score"),
        virality_potential(rate, F.col("release_date"), analysis_date, rule).alias(
            "virality_potential"
        ),
        F.lit(analysis_date).alias("analysis_date"),
    )


def tracks_silver(
    bronze: Bronze,
    analysis_date: date,
    junk_rule: JunkRule = JunkRule(),
    virality_rule: ViralityRule = ViralityRule(),
) -> DataFrame:
    """Build the silver table: drop junk tracks, left join the rest to their videos and score the result."""
    side = VideoJoinSide.of(bronze)
    tracks = drop_junk_tracks(unified_tracks(bronze, side), junk_rule)
    return score_matches(
        match_videos(tracks, bronze, side=side), analysis_date, virality_rule
    )


def _has_many_tracks(bronze: Bronze) -> bool:
    return is_costly_to_shuffle(bronze.catalogue, bronze.charts, bronze.genre_tracks)


def _find_hot_artists(bronze: Bronze, side: VideoJoinSide | None) -> DataFrame | None:
    """Return artists with too many tracks or track-video pairs for a single task, or None if there are none."""
    video_hot_artists = side.hot["artist_name"].grid if side and side.hot else None
    artist_dfs = [
        df.select("artist_name")
        for df in (video_hot_artists, bronze.crowded_artists)
        if df is not None
    ]
    return union_tables(*artist_dfs) if artist_dfs else None


def _unify_by_joins(
    bronze: Bronze,
    catalogue: DataFrame,
    charts: DataFrame,
    genre_tracks: DataFrame,
    albums: DataFrame,
) -> DataFrame:
    """Join tracks by song and then by album, distributing the rows of a skewed song or album across tasks."""
    catalogue_keys, chart_keys, genre_keys = bronze.track_keys
    hot_deezer_songs, hot_songs, hot_albums = HotKeys.find_all(
        [
            (SONG_KEYS, [chart_keys], [genre_keys]),
            (SONG_KEYS, [catalogue_keys], [chart_keys, genre_keys]),
            (_ALBUM_KEYS, bronze.track_keys, [_album_dates(bronze.albums)]),
        ]
    )
    # Join the two small tables first so that the catalogue is shuffled by song only once.
    tracks = match_songs(
        catalogue, match_songs(charts, genre_tracks, hot_deezer_songs), hot_songs
    )
    return attach_album_dates(tracks, albums, hot_albums).withColumn(
        _IS_PARTITIONED_BY_ARTIST, F.lit(False)
    )


def _unify_by_artist(
    catalogue: DataFrame, charts: DataFrame, genre_tracks: DataFrame, albums: DataFrame
) -> DataFrame:
    """Produce the same tracks as ``_unify_by_joins`` with a single shuffle, leaving them partitioned by artist.

    One shuffle is enough because the song and album keys both include the artist.
    """
    fill_cols = ["track_id", "album_name", "duration_seconds"]
    source = F.col("source")

    def build_listings(tracks: DataFrame, charted: Column) -> DataFrame:
        return tracks.select(
            *SONG_KEYS, F.struct(*fill_cols, charted.alias("charted")).alias("listing")
        )

    sources = {
        _CATALOGUE: catalogue,
        _CHART: build_listings(charts, F.col("is_on_deezer_charts")),
        _GENRE_LIST: build_listings(genre_tracks, F.lit(0)),
        _ALBUM_SEARCH: _album_dates(albums)
        .dropna(subset=_ALBUM_KEYS)
        .withColumnRenamed("album_date", "release_date"),
    }
    combined = union_tables(
        *[
            table.withColumn("source", F.lit(priority))
            for priority, table in sources.items()
        ]
    )
    song_window = Window.partitionBy(SONG_KEYS)
    has_keys = F.col("track_title").isNotNull() & F.col("artist_name").isNotNull()

    def collect_matches(priority: int) -> Column:
        return F.when(
            source < priority,
            F.collect_list(
                F.when(has_keys & (source == priority), combined.listing)
            ).over(song_window),
        )

    # Keep each song's rows from its highest-priority source and explode their matches from the other sources.
    is_primary = ~has_keys | (source == F.min(source).over(song_window))
    tracks = (
        combined.repartition(
            get_shuffle_partitions(combined.sparkSession), "artist_name"
        )
        .withColumns(
            {
                "leads": is_primary,
                "chart": collect_matches(_CHART),
                "genre": collect_matches(_GENRE_LIST),
            }
        )
        .filter("leads")
        .withColumn("chart", F.explode_outer("chart"))
        .withColumn("genre", F.explode_outer("genre"))
        .withColumns(
            {
                name: F.coalesce(
                    name, f"listing.{name}", f"chart.{name}", f"genre.{name}"
                )
                for name in fill_cols
            }
        )
        .withColumn(
            "is_on_deezer_charts", F.coalesce("listing.charted", "chart.charted")
        )
    )
    # Wrap dates in a struct so collect_list keeps nulls: an undated album must still produce a row per track.
    dates = F.collect_list(
        F.when(source == _ALBUM_SEARCH, F.struct("release_date"))
    ).over(Window.partitionBy(_ALBUM_KEYS))
    return (
        tracks.withColumn("album", dates)
        .filter(source != _ALBUM_SEARCH)
        .withColumn("album", F.explode_outer("album"))
        .withColumn("release_date", F.coalesce("release_date", "album.release_date"))
        .select(
            *TRACK_COLUMNS,
            "is_on_deezer_charts",
            F.lit(True).alias(_IS_PARTITIONED_BY_ARTIST),
        )
    )


def _split_by_artist(df: DataFrame, artists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match the small ``artists`` table and the rest, using null-safe equality."""
    artist_lookup = F.broadcast(artists.select(F.col("artist_name").alias("_listed")))
    join_condition = F.col("artist_name").eqNullSafe(F.col("_listed"))
    return df.join(artist_lookup, join_condition, "semi"), df.join(
        artist_lookup, join_condition, "anti"
    )


def _is_in_release_window() -> Column:
    # Non-nullable, so the optimiser infers no filter on the tracks and both artist joins can reuse one shuffle.
    return F.coalesce(F.col("release_date") >= F.col("first_release"), F.lit(False))


class _BroadcastJoins:
    """Track-video joins for video tables that are small enough to broadcast."""

    def left(self, tracks: DataFrame, videos: DataFrame, key: str) -> DataFrame:
        return tracks.join(F.broadcast(videos), key, "left")

    def in_time(self, tracks: DataFrame, videos: DataFrame) -> DataFrame:
        return tracks.join(F.broadcast(videos), "artist_name").filter(
            _is_in_release_window()
        )

    def by_title(
        self, tracks: DataFrame, channels: DataFrame, videos: DataFrame
    ) -> DataFrame:
        """Left join tracks to channels on artist, then to videos on title."""
        return self.left(
            self.left(tracks, channels, "artist_name"), videos, "track_title"
        )


@dataclass(frozen=True)
class _SaltedJoins:
    """Salted track-video joins for video tables of any size. Hot artists' tracks are bucketed by release date range."""

    hot: dict[str, HotKeys]

    def left(self, tracks: DataFrame, videos: DataFrame, key: str) -> DataFrame:
        return self.hot[key].join(tracks, videos, "left", _MATCH_KEYS, multiplies=True)

    def in_time(self, tracks: DataFrame, videos: DataFrame) -> DataFrame:
        return (
            self.hot["artist_name"]
            .join_from(tracks, videos, "first_release", _MATCH_KEYS)
            .filter(_is_in_release_window())
        )

    def by_title(
        self, tracks: DataFrame, channels: DataFrame, videos: DataFrame
    ) -> DataFrame:
        return self.left(
            self.left(tracks, channels, "artist_name"), videos, "track_title"
        )


@dataclass(frozen=True)
class _PrepartitionedJoins:
    """Track-video joins for large track tables flagged as partitioned by artist, except for ``busy_artists``.

    Only tracks by hot artists and tracks whose title passes the ``video_titles`` Bloom filter are reshuffled.
    """

    salted: _SaltedJoins
    video_titles: BloomFilter
    busy_artists: DataFrame | None

    def in_time(self, tracks: DataFrame, videos: DataFrame) -> DataFrame:
        """Return channel matches, plus unmatched pre-partitioned tracks whose title the Bloom filter rules out."""
        partitioned, hot_tracks = self._parts(tracks)
        hot_matches = []
        if self.busy_artists is not None:
            hot_videos, videos = _split_by_artist(videos, self.busy_artists)
            hot_matches.append(self.salted.in_time(hot_tracks, hot_videos))
        join_condition = (
            F.col("artist_name") == F.col("channel")
        ) & _is_in_release_window()
        joined = partitioned.join(
            videos.withColumnRenamed("artist_name", "channel"), join_condition, "left"
        )
        return union_tables(
            joined.filter(F.col("channel").isNotNull() | ~F.col("is_candidate")),
            *hot_matches,
        )

    def by_title(
        self, tracks: DataFrame, channels: DataFrame, videos: DataFrame
    ) -> DataFrame:
        """Join on title, omitting pre-partitioned tracks the Bloom filter rules out, since ``in_time`` covers them."""
        partitioned, hot_tracks = self._parts(tracks)
        # The optimiser would infer this filter only for the unsalted join, so the two joins could not share a scan.
        channels = channels.filter(F.col("artist_name").isNotNull())
        hot_tracks = self.salted.left(hot_tracks, channels, "artist_name")
        hot_candidates, non_candidates = self.video_titles.split(
            hot_tracks, ["track_title"]
        )
        candidates = union_tables(
            partitioned.filter("is_candidate").join(channels, "artist_name", "left"),
            hot_candidates,
        )
        return union_tables(
            self.salted.left(candidates, videos, "track_title"), non_candidates
        )

    def _parts(self, tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split tracks into pre-partitioned rows and hot-artist rows.

        The flag is a literal in each union branch, so the optimiser prunes the other branch.
        """
        partitioned = self.video_titles.mark(
            tracks.filter(_IS_PARTITIONED_BY_ARTIST), ["track_title"], "is_candidate"
        )
        return partitioned, tracks.filter(~F.col(_IS_PARTITIONED_BY_ARTIST))


def _choose_join_strategy(
    tracks: DataFrame, bronze: Bronze, side: VideoJoinSide
) -> tuple[DataFrame, _BroadcastJoins | _SaltedJoins | _PrepartitionedJoins]:
    """Return the tracks and a join strategy that distributes skewed artist and title keys across tasks.

    Even small inputs can have a large join fan-out. If the video files fit Spark's broadcast threshold, the videos
    are broadcast and the tracks are repartitioned evenly. Otherwise the hot keys are salted.
    """
    spark = tracks.sparkSession
    if not side.hot:
        parallelism = max(spark.sparkContext.defaultParallelism, _MIN_JOIN_PARTITIONS)
        num_partitions = (
            get_shuffle_partitions(spark)
            if is_large_input(*bronze.track_keys)
            else parallelism
        )
        return tracks.repartition(num_partitions), _BroadcastJoins()

    salted_joins = _SaltedJoins(side.hot)
    if _IS_PARTITIONED_BY_ARTIST not in tracks.columns or not _has_many_tracks(bronze):
        return tracks, salted_joins
    video_titles = BloomFilter.of(_video_join_keys(side.named), ["track_title"])
    return tracks, _PrepartitionedJoins(
        salted_joins, video_titles, _find_hot_artists(bronze, side)
    )


def _video_join_keys(videos: DataFrame) -> DataFrame:
    return videos.select("video_title", "channel_title").toDF(*SONG_KEYS)


def _album_dates(albums: DataFrame) -> DataFrame:
    return albums.select("search_query", "artist_name", "release_date").toDF(
        *_ALBUM_KEYS, "album_date"
    )


def _filter_titled_tracks(tracks: DataFrame) -> DataFrame:
    return tracks.filter(F.col("track_title").isNotNull())
