"""Streams that incrementally update engagement aggregates as video details land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trackpulse.functions.temporal import utc_date
from trackpulse.jobs.steps import build_tables_concurrently
from trackpulse.operators.merge import keep_last, union_tables
from trackpulse.operators.sieve import BloomFilter, is_costly_to_shuffle
from trackpulse.operators.sizes import broadcast_limit, estimate_size_bytes
from trackpulse.operators.skew import HotKeys, lookup_join
from trackpulse.plans import youtube
from trackpulse.plans.bronze import Bronze, matchable_videos
from trackpulse.plans.silver import SONG_KEYS, drop_junk_tracks, unified_tracks
from trackpulse.plans.totals import artist_averages, artist_track_counts
from trackpulse.session import session_settings
from trackpulse.sources.raw import read_raw, read_raw_with_origin
from trackpulse.sources.responses import (
    RESPONSE_ID,
    YOUTUBE_VIDEOS,
    parse_successful_responses,
)
from trackpulse.sources.schemas import RESPONSES_SCHEMA
from trackpulse.sources.scratch import is_local_mode, short_lived_tables
from trackpulse.sources.tables import TableFolder, empty_table
from trackpulse.streaming.base import ResponseStream
from trackpulse.streaming.live_table import VERSIONS_KEPT, MergeOnReadTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_engagement(responses: DataFrame) -> DataFrame:
    """Compute the fetch count, total views and mean engagement rate of complete videos per request date.

    Accepts streaming or batch input. Each response is pre-aggregated before deduplication, so only a few
    numbers per response are shuffled and the deduplication state holds only its ID.
    """

    def array_sum(values: Column, zero: Column) -> Column:
        return F.aggregate(values, zero, lambda acc, value: acc + value)

    views = F.transform("videos", lambda item: youtube.video_counters(item)["views"])
    rates = F.transform(
        "videos", lambda item: youtube.video_engagement(youtube.video_counters(item))
    )
    return (
        parse_successful_responses(responses, YOUTUBE_VIDEOS)
        .withColumn("videos", F.filter("items", youtube.is_complete_video))
        .select(
            *RESPONSE_ID,
            utc_date("fetched_at").alias("fetch_day"),
            F.size("videos").alias("fetches"),
            array_sum(views, F.lit(0).cast("bigint")).alias("views"),
            array_sum(rates, F.lit(0.0)).alias("rate_sum"),
        )
        .filter(F.col("fetches") > 0)
        .dropDuplicates(RESPONSE_ID)
        .groupBy("fetch_day")
        .agg(
            F.sum("fetches").alias("fetch_count"),
            F.sum("views").alias("total_views"),
            (F.sum("rate_sum") / F.sum("fetches")).alias("avg_engagement"),
        )
    )


class DailyEngagementStream(ResponseStream):
    """Runs ``daily_engagement`` as a stateful aggregation. Each micro-batch overwrites the table (one row per day)."""

    name, platform = "daily_engagement", "youtube"

    def prepare(self) -> None:
        if not self.state.exists("rows"):
            self.apply(daily_engagement(empty_table(self.spark, RESPONSES_SCHEMA)))

    def sink(self, responses: DataFrame) -> DataStreamWriter:
        return super().sink(daily_engagement(responses)).outputMode("complete")

    def start(
        self,
        landing_path: str,
        files_per_batch: int = 1000,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, defaulting to the RocksDB state store because deduplication state never expires."""
        defaults = {_STATE_STORE: _ROCKSDB}
        if is_local_mode(self.spark):
            # Each shuffle partition opens its own state stores, and stateful partitions are never coalesced.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_settings(
            self.spark,
            {key: self.spark.conf.get(key, value) for key, value in defaults.items()},
        ):
            return super().start(landing_path, files_per_batch, trigger_interval)

    def apply(self, batch: DataFrame) -> None:
        self.state.replace("rows", batch)
        self.state.remove_own_superseded("rows", VERSIONS_KEPT)

    def table(self) -> DataFrame:
        return self.state.read("rows")


class ArtistPerformanceStream(ResponseStream):
    """Maintains the artist gold table from a static track snapshot and streaming video updates.

    Each micro-batch recomputes only the artists that could match an old or new version of one of its videos.
    Their metrics are fully recomputed, so rounding errors cannot accumulate and replays are idempotent.

    Tracks are snapshotted when the stream first starts. After a daily rebuild, start it in a new output folder.
    """

    name, platform = "artist_performance", "youtube"

    def __init__(self, stored: TableFolder, output: TableFolder) -> None:
        super().__init__(stored, output)
        artist_keys = ("artist_name",)
        self.videos = MergeOnReadTable(
            self.state, "videos", ("video_id",), youtube.latest_videos
        )
        self.artists = MergeOnReadTable(
            self.state,
            "averages",
            artist_keys,
            lambda df: keep_last(df, artist_keys, ["revision"]),
        )

    def prepare(self) -> None:
        def create_track_tables() -> None:
            if not self.state.exists("tracks"):
                bronze = Bronze.computed(
                    partial(read_raw, self.stored, missing_ok=True)
                )
                tracks = drop_junk_tracks(unified_tracks(bronze))
                self.state.replace(
                    "tracks", tracks.select("track_id", *SONG_KEYS, "release_date")
                )
            if not self.state.exists("track_counts"):
                self.state.replace(
                    "track_counts", artist_track_counts(self.state.read("tracks"))
                )

        def read_stored_videos() -> DataFrame:
            return matchable_videos(
                read_raw_with_origin(self.stored, "youtube_videos", missing_ok=True)
            )

        steps = {
            "tracks": create_track_tables,
            "videos": partial(self.videos.create, read_stored_videos),
        }
        build_tables_concurrently(self.spark, steps, lambda name: steps[name]())
        self.artists.create(
            lambda: self._averages(self.state.read("tracks"), self.videos.read())
        )

    def apply(self, batch: DataFrame) -> None:
        with short_lived_tables(self.spark) as materialize:
            incoming_videos = materialize(
                matchable_videos(youtube.incoming_videos(batch)), "fetched"
            )
            video_versions = union_tables(self.videos.unmerged(), incoming_videos)
            changed_videos = materialize(
                _semi_join(video_versions, "video_id", incoming_videos, "video_id"),
                "changed",
            )
            all_tracks = self.state.read("tracks").drop("track_id")
            affected_tracks = materialize(
                _get_affected_artist_tracks(all_tracks, changed_videos), "tracks"
            )
            candidate_videos = materialize(
                _get_latest_candidate_videos(video_versions, affected_tracks), "videos"
            )
            # Commit artists first: adding the videos may compact away old versions that a replay would need.
            self.artists.add(self._averages(affected_tracks, candidate_videos))
            self.videos.add(incoming_videos)

    def table(self) -> DataFrame:
        return self.state.read("track_counts").join(
            self.artists.read().drop("revision"), "artist_name"
        )

    def _averages(self, tracks: DataFrame, videos: DataFrame) -> DataFrame:
        return artist_averages(tracks, videos).withColumn(
            "revision", F.lit(self.artists.next_revision())
        )


def _get_affected_artist_tracks(
    tracks: DataFrame, changed_videos: DataFrame
) -> DataFrame:
    """Return all tracks by artists that match a changed video on title or channel name."""
    by_title = _semi_join(tracks, "track_title", changed_videos, "video_title").select(
        "artist_name"
    )
    by_channel = changed_videos.select(F.col("channel_title").alias("artist_name"))
    return _semi_join(
        tracks, "artist_name", union_tables(by_title, by_channel), "artist_name"
    )


def _get_latest_candidate_videos(
    video_versions: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return the latest version of each video for which any version matches a track's title or artist."""
    candidates = union_tables(
        _semi_join(video_versions, "video_title", tracks, "track_title"),
        _semi_join(video_versions, "channel_title", tracks, "artist_name"),
    )
    return youtube.latest_videos(
        _semi_join(video_versions, "video_id", candidates, "video_id")
    )


def _semi_join(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Semi-join ``left`` to ``right`` on the given keys, choosing the join strategy by estimated size."""
    join_keys = right.select(F.col(right_key).alias(left_key))
    if estimate_size_bytes(join_keys) <= broadcast_limit(left.sparkSession):
        return left.join(join_keys, left_key, "semi")
    if not is_costly_to_shuffle(left):
        return lookup_join(left, join_keys.distinct(), [left_key], "semi")
    candidates, _ = BloomFilter.of(join_keys, [left_key]).split(left, [left_key])
    return HotKeys.find([left_key], [left]).lookup(
        candidates, join_keys.distinct(), "semi"
    )
