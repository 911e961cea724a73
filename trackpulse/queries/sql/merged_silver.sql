-- The silver rows once all landed responses are merged, without the columns that depend on the run date.
WITH
    new_charts AS MATERIALIZED {{deezer_charts_ingest}},
    new_genres AS MATERIALIZED {{deezer_genres_ingest}},
    new_albums AS MATERIALIZED {{spotify_albums_ingest}},
    new_tracks AS MATERIALIZED {{spotify_tracks_ingest}},
    new_videos AS MATERIALIZED {{youtube_videos_ingest}},
    new_cache AS MATERIALIZED {{merge_search_cache}}
SELECT * EXCLUDE (virality_potential, analysis_date)
FROM (
    WITH
        deezer_charts AS (FROM new_charts),
        deezer_genres AS (FROM new_genres),
        spotify_search AS (FROM new_albums),
        spotify_tracks AS (FROM new_tracks),
        youtube_videos AS (FROM new_videos),
        youtube_search_cache AS (FROM new_cache)
    FROM {{tracks_silver}}
)
