"""Daily ingestion: merge landed responses into the raw tables and clean video titles."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.origin import origin_response
from trackpulse.jobs.steps import build_tables_concurrently, step
from trackpulse.operators.merge import MergeRule, merge_changes, union_tables
from trackpulse.operators.sieve import is_costly_to_shuffle, merge_duplicates
from trackpulse.plans import deezer, spotify, youtube
from trackpulse.sources import responses as api
from trackpulse.sources.raw import read_raw, read_raw_with_origin
from trackpulse.sources.responses import read_responses
from trackpulse.sources.schemas import ORIGIN, RAW_TABLES, RESPONSES_SCHEMA
from trackpulse.sources.scratch import materialize
from trackpulse.sources.search_cache import SEARCH_CACHE, write_by_genre
from trackpulse.sources.tables import TableFolder

CLEAN_VIDEOS = "youtube_videos_clean"
VIDEO_GENRES = "youtube_search"
KEPT_RESPONSES = "kept_responses"
MERGED_TABLES = tuple(name for name in RAW_TABLES if name != SEARCH_CACHE)

RowCounts = dict[str, int]


@dataclass(frozen=True)
class IngestJob:
    """Merges the responses in ``landing`` with the tables in ``stored`` and overwrites those in ``output``.

    ``stored`` and ``output`` may be the same folder for incremental daily loads. A missing stored table is
    treated as empty, and an empty merge result skips the write. Merged rows retain their ``origin``, so
    late-arriving responses are still merged in the correct order.

    Some responses can only be processed together with others that may land on a different day. These are
    retained in the ``KEPT_RESPONSES`` subfolder and replayed when they could affect a table.
    """

    stored: TableFolder
    landing: TableFolder
    output: TableFolder

    def deezer_charts(self) -> RowCounts:
        """Upsert the tracks of every chart."""
        with step("deezer_charts"):
            tracks = deezer.incoming_tracks(
                deezer.flatten_chart_tracks(read_responses(self.landing, "deezer"))
            )
            return self._merge("deezer_charts", tracks, deezer.latest_tracks)

    def deezer_genres(self) -> RowCounts:
        """Upsert the top tracks of the artists listed under each genre."""
        endpoints = (api.DEEZER_GENRE_ARTISTS, api.DEEZER_ARTIST_TOP)
        return self._merge_pairs(
            "deezer_genres",
            endpoints,
            deezer.winning_genre_tracks,
            deezer.latest_tracks,
        )

    def deezer_albums(self) -> RowCounts:
        """Merge the charts, then upsert the tracks of the albums on the merged chart.

        Responses for other albums are deferred until those albums appear on the chart. Tracks already merged
        are retained if their album leaves the chart.
        """
        counts = self.deezer_charts()
        table = "deezer_albums"
        with step(table):
            charts = read_raw(self.output, "deezer_charts", missing_ok=True)
            responses = union_tables(
                self._kept(table), read_responses(self.landing, "deezer")
            )
            tracks = deezer.incoming_tracks(
                deezer.flatten_chart_album_tracks(charts, responses)
            )
            counts |= self._merge(table, tracks, deezer.latest_tracks)
            pending = deezer.filter_album_responses(
                charts, responses, charted=False
            ).dropDuplicates(api.RESPONSE_ID)
            retained = self.output.child(KEPT_RESPONSES)
            retained.replace(table, pending, skip_empty=not retained.exists(table))
        return counts

    def spotify_albums(self) -> RowCounts:
        """Insert new albums from the search results."""
        with step("spotify_search"):
            albums = spotify.incoming_albums(read_responses(self.landing, "spotify"))
            return self._merge("spotify_search", albums, spotify.earliest_albums)

    def spotify_tracks(self) -> RowCounts:
        """Insert new tracks for the albums in the search results."""
        endpoints = (api.SPOTIFY_ALBUM_SEARCH, api.SPOTIFY_ALBUM_TRACKS)
        return self._merge_pairs(
            "spotify_tracks", endpoints, spotify.winning_tracks, spotify.earliest_tracks
        )

    def youtube_videos(self) -> RowCounts:
        """Upsert fetched video details and compute engagement rates."""
        with step(table := "youtube_videos"):
            videos = youtube.incoming_videos(read_responses(self.landing, "youtube"))
            merged = youtube.with_engagement_rate(
                self._merged(table, videos, youtube.latest_videos)
            )
            return {table: self.output.replace(table, merged, skip_empty=True)}

    def youtube_search(self) -> RowCounts:
        """Add search hits to the cache, then rebuild the table that maps each video to one genre."""
        with step(SEARCH_CACHE):
            stored = read_raw(self.stored, SEARCH_CACHE, missing_ok=True)
            cache = youtube.merge_search_cache(
                stored, read_responses(self.landing, "youtube")
            )
            cache_count = self.output.replace(
                SEARCH_CACHE, cache, skip_empty=True, writer=write_by_genre
            )
        with step(VIDEO_GENRES):
            genres = youtube.resolve_video_genre(
                read_raw(self.output, SEARCH_CACHE, missing_ok=True)
            )
            return {
                SEARCH_CACHE: cache_count,
                VIDEO_GENRES: self.output.replace(
                    VIDEO_GENRES, genres, skip_empty=True
                ),
            }

    def run(self, tables: Collection[str] = MERGED_TABLES) -> RowCounts:
        """Merge the given tables concurrently."""
        merge_fns = {
            "deezer_charts": self.deezer_charts,
            "deezer_genres": self.deezer_genres,
            "deezer_albums": self.deezer_albums,
            "spotify_search": self.spotify_albums,
            "spotify_tracks": self.spotify_tracks,
            VIDEO_GENRES: self.youtube_search,
            "youtube_videos": self.youtube_videos,
        }
        # The album merge includes the chart merge.
        target_tables = sorted(
            set(tables) - ({"deezer_charts"} if "deezer_albums" in tables else set())
        )
        results = build_tables_concurrently(
            self.output.spark, target_tables, lambda table: merge_fns[table]()
        )
        return {
            table: row_count
            for counts in results.values()
            for table, row_count in counts.items()
        }

    def _merge(self, table: str, incoming: DataFrame, rule: MergeRule) -> RowCounts:
        return {
            table: self.output.replace(
                table, self._merged(table, incoming, rule), skip_empty=True
            )
        }

    def _merged(
        self,
        table: str,
        incoming: DataFrame,
        rule: MergeRule,
        replayed: DataFrame | None = None,
    ) -> DataFrame:
        """Merge incoming and stored rows, excluding stored rows that came from ``replayed`` responses."""
        stored = read_raw_with_origin(self.stored, table, missing_ok=True)
        if replayed is not None:
            stored = _exclude_rows_from_responses(stored, replayed)
        version = self.stored.current(table)
        if version is None or ORIGIN.name not in version.schema.names:
            if is_costly_to_shuffle(stored):
                return merge_duplicates(
                    union_tables(stored, materialize(incoming, "incoming")),
                    stored.columns[:1],
                    rule,
                )
            return rule(union_tables(stored, incoming))
        # A previous merge already deduplicated the table by ID, so only incoming IDs need merging.
        changes = materialize(rule(incoming), "changes")
        return merge_changes(stored, changes, changes.count(), stored.columns[:1], rule)

    def _merge_pairs(
        self,
        table: str,
        endpoints: Sequence[api.Endpoint],
        join_fn: Callable[[DataFrame], DataFrame],
        rule: MergeRule,
    ) -> RowCounts:
        """Merge rows built by joining list and detail responses from the same run.

        A late-arriving response can complete a pair, or supersede a page so that a row from a later run takes
        precedence. Retained responses are therefore replayed from the earliest run in the new batch onward,
        and the resulting rows replace those they produced previously.
        """
        with step(table):
            landed = read_responses(self.landing, endpoints[0].platform)
            landed = landed.filter(
                F.col("endpoint").isin([endpoint.name for endpoint in endpoints])
            )
            responses, new_responses, replayed = landed, landed, None
            if self.stored.child(KEPT_RESPONSES).exists(table):
                replayed = self._kept(table).filter(
                    F.col("run_id") >= _min_run_id(landed)
                )
                responses, new_responses = union_tables(replayed, landed), landed.join(
                    replayed, api.RESPONSE_ID, "anti"
                )
            merged = self._merged(table, join_fn(responses), rule, replayed)
            retained = self.output.child(KEPT_RESPONSES)

            def write_table(name: str) -> int:
                if name == table:
                    return self.output.replace(table, merged, skip_empty=True)
                if self.stored.root == self.output.root and retained.exists(table):
                    return retained.append(table, new_responses)
                return retained.replace(
                    table,
                    union_tables(self._kept(table), new_responses),
                    skip_empty=True,
                )

            return {
                table: build_tables_concurrently(
                    self.output.spark, [table, f"{KEPT_RESPONSES}/{table}"], write_table
                )[table]
            }

    def _kept(self, table: str) -> DataFrame:
        return self.stored.child(KEPT_RESPONSES).read(
            table, RESPONSES_SCHEMA, missing_ok=True
        )


def store_clean_videos(videos: DataFrame, output: TableFolder) -> RowCounts:
    """Overwrite the cleaned video table, even if there are no videos."""
    with step(CLEAN_VIDEOS):
        return {
            CLEAN_VIDEOS: output.replace(CLEAN_VIDEOS, youtube.clean_videos(videos))
        }


def _min_run_id(responses: DataFrame) -> int | None:
    return responses.agg(F.min("run_id")).first()[0]


def _exclude_rows_from_responses(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Drop stored rows that originated from ``responses``. Rows from earlier runs skip the join to avoid a shuffle."""
    run_id, request_no = origin_response(F.col(ORIGIN.name))
    is_recent = F.coalesce(run_id >= _min_run_id(responses), F.lit(False))
    join_condition = (run_id == F.col("run_id")) & (request_no == F.col("request_no"))
    recent = stored.filter(is_recent).join(
        responses.select(api.RESPONSE_ID).distinct(), join_condition, "anti"
    )
    return union_tables(stored.filter(~is_recent), recent)
