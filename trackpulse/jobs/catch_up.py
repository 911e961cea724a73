"""Backfill the raw tables over any number of landing days and record a daily change log."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.origin import fetched_origin
from trackpulse.functions.temporal import utc_date
from trackpulse.jobs.ingest import MERGED_TABLES, VIDEO_GENRES, RowCounts
from trackpulse.jobs.steps import build_tables_concurrently, step
from trackpulse.operators.merge import union_tables
from trackpulse.plans import changes, youtube
from trackpulse.sources.raw import read_raw_with_origin
from trackpulse.sources.responses import PLATFORMS, RESPONSE_ID, read_responses
from trackpulse.sources.schemas import RAW_TABLES
from trackpulse.sources.scratch import short_lived_tables
from trackpulse.sources.search_cache import SEARCH_CACHE, write_by_genre
from trackpulse.sources.tables import TableFolder, write_parquet

CHANGES = "raw_changes"
_TRACK_LIST_ENDPOINTS = {
    "deezer_genres": "top_tracks",
    "deezer_albums": "album_tracks",
    "spotify_tracks": "pages",
}
_KEEP_FIRST_TABLES = ("spotify_search", "spotify_tracks", VIDEO_GENRES)


@dataclass(frozen=True)
class CatchUpJob:
    """Merges the responses in ``landing`` into the raw tables of ``output``, in day order and in a single pass.

    The first run snapshots the tables of ``stored`` into ``start``, and every run appends its parsed responses to
    ``journal``. Later runs therefore need only new responses, and the tables and change log are the same however
    the days are batched into runs. Each response body is parsed once, but every run scans the full journal. To
    reduce that cost, seed a new output folder from this one's tables once no more late responses are expected.

    Duplicate journal rows have no effect and tables are fully overwritten, so an interrupted run is safe to retry.
    """

    stored: TableFolder
    landing: TableFolder
    output: TableFolder

    def run(self) -> RowCounts:
        """Write the merged tables, the search cache and ``CHANGES``, and return the row count written to each."""
        spark = self.output.spark
        build_tables_concurrently(
            spark, RAW_TABLES.keys() - {VIDEO_GENRES}, self._keep_start
        )
        build_tables_concurrently(spark, changes.PARSERS, self._keep_parsed)
        with short_lived_tables(spark) as persist:
            with step("deezer_charts"):
                charts = persist(self._states("deezer_charts"), "deezer_charts")
            states = build_tables_concurrently(
                spark,
                MERGED_TABLES,
                lambda table: (
                    charts
                    if table == "deezer_charts"
                    else persist(self._states(table, charts), table)
                ),
            )
            return build_tables_concurrently(
                spark, [*RAW_TABLES, CHANGES], partial(self._write, states=states)
            )

    def changes(self) -> DataFrame:
        """Read the full change log, which is partitioned by ``landed_day``."""
        return self.output.read_version(CHANGES, self.output.current(CHANGES))

    def _keep_start(self, table: str) -> None:
        baseline = self.output.child("start")
        if not baseline.exists(table):
            df = read_raw_with_origin(self.stored, table, missing_ok=True)
            baseline.replace(table, df.withColumn("since", F.lit(changes.ALWAYS)))

    def _keep_parsed(self, kind: str) -> None:
        responses = read_responses(self.landing, changes.PARSERS[kind][0])
        self.output.child("journal").append(
            kind, changes.parse_responses(responses, kind)
        )

    def _hits(self) -> DataFrame:
        return union_tables(
            *[
                self.output.child(folder).read(SEARCH_CACHE)
                for folder in ("start", "journal")
            ]
        )

    def _states(self, table: str, chart_states: DataFrame | None = None) -> DataFrame:
        if table == VIDEO_GENRES:
            candidates = changes.open_ended_candidates(
                self._hits().dropna(subset="video_id"),
                table,
                youtube.genre_rank(F.col("genre")),
            )
        else:
            baseline = changes.open_ended_candidates(
                self.output.child("start").read(table), table, F.col("origin")
            )
            candidates = union_tables(baseline, self._fetched(table, chart_states))
        if table == "youtube_videos":
            candidates = youtube.with_engagement_rate(candidates)
        return changes.build_state_history(
            candidates,
            self._key_sources(table),
            last_wins=table not in _KEEP_FIRST_TABLES,
        )

    def _key_sources(self, table: str) -> list[DataFrame]:
        """Return the baseline and journal data that supply a table's keys."""
        if table == VIDEO_GENRES:
            return [self._hits()]
        parsed = self.output.child("journal").read(
            _TRACK_LIST_ENDPOINTS.get(table, table)
        )
        fetched = (
            parsed.select(F.inline("items")) if table == "spotify_tracks" else parsed
        )
        return [self.output.child("start").read(table), fetched]

    def _fetched(self, table: str, chart_states: DataFrame | None) -> DataFrame:
        read_journal = self.output.child("journal").read
        if table == "deezer_genres":
            return changes.genre_candidates(
                read_journal("listings"), read_journal("top_tracks")
            )
        if table == "deezer_albums":
            return changes.album_candidates(read_journal("album_tracks"), chart_states)
        if table == "spotify_tracks":
            return changes.track_candidates(
                read_journal("spotify_search"), read_journal("pages")
            )
        position_col = "album_pos" if table == "spotify_search" else "pos"
        return changes.open_ended_candidates(
            read_journal(table), table, fetched_origin(*RESPONSE_ID, position_col)
        )

    def _write(self, table: str, states: dict[str, DataFrame]) -> int:
        if table == CHANGES:
            return self._record(
                union_tables(
                    *[changes.changes(df, name) for name, df in states.items()]
                )
            )
        if table == SEARCH_CACHE:
            cache = youtube.distinct_hits(self._hits())
            return self.output.replace(
                table, cache, skip_empty=True, writer=write_by_genre
            )
        df = changes.current_rows(states[table])
        return self.output.replace(
            table, df.drop("origin") if table == VIDEO_GENRES else df, skip_empty=True
        )

    def _record(self, all_changes: DataFrame) -> int:
        """Write the changes from this run's earliest landing day onward. Earlier days cannot have changed."""
        responses = union_tables(
            *[read_responses(self.landing, platform) for platform in PLATFORMS]
        )
        first_day = responses.agg(F.min(utc_date("landed_at"))).first()[0]
        is_affected = F.col("landed_day") >= F.lit(first_day).cast("date")
        new_changes = all_changes.filter(is_affected)
        write_by_day = partial(write_parquet, partition_by=["landed_day"])
        if (
            self.output.exists(CHANGES)
            and not self.changes().filter(is_affected).isEmpty()
        ):
            change_log = union_tables(self.changes().filter(~is_affected), new_changes)
            return self.output.replace(
                CHANGES, change_log.hint("rebalance", "landed_day"), writer=write_by_day
            )
        return self.output.append(
            CHANGES, new_changes.hint("rebalance", "landed_day"), writer=write_by_day
        )
