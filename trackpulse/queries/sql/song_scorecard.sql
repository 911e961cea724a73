WITH
    new_charts AS MATERIALIZED {{deezer_charts_ingest}},
    new_genres AS MATERIALIZED {{deezer_genres_ingest}},
    new_tracks AS MATERIALIZED {{spotify_tracks_ingest}},
    new_videos AS MATERIALIZED {{youtube_videos_ingest}}
FROM (
    WITH
        deezer_charts AS (FROM new_charts),
        deezer_genres AS (FROM new_genres),
        spotify_tracks AS (FROM new_tracks),
        youtube_videos AS (FROM new_videos),
        videos AS MATERIALIZED {{youtube_clean_bronze}},
        records AS MATERIALIZED (
            SELECT
                song_key, record_key, charted, best_position,
                nullif(trim(track_title, ' '), '') AS title, nullif(trim(artist_name, ' '), '') AS artist
            FROM (
                SELECT 'spotify:' || track_id AS record_key, track_title, artist_name, false AS charted
                FROM {{spotify_tracks_bronze}}
                UNION ALL SELECT 'deezer:' || deezer_chart_id, track_title, artist_name, true
                FROM {{deezer_charts_bronze}}
                UNION ALL SELECT 'deezer:' || deezer_genre_id, track_title, artist_name, false
                FROM {{deezer_genre_bronze}}
            )
            JOIN {{song_identity_clusters}} USING (record_key)
            LEFT JOIN {{chart_history}} ON record_key = 'deezer:' || id
        ),
        song_names AS (
            SELECT DISTINCT song_key, title, artist FROM records WHERE title IS NOT NULL AND artist IS NOT NULL
        ),
        song_videos AS (
            SELECT song_key, video_id FROM song_names JOIN videos ON video_title = title
            UNION
            SELECT song_key, video_id
            FROM song_names
            JOIN {{video_title_mentions}} ON title = trim(track_title, ' ') AND artist = trim(artist_name, ' ')
        )
    SELECT
        song_key, name.title AS track_title, name.artist AS artist_name,
        spotify_ids, deezer_ids, charted, best_position,
        coalesce(video_count, 0) AS video_count, coalesce(total_views, 0)::BIGINT AS total_views, avg_engagement
    FROM (
        SELECT
            song_key,
            count(DISTINCT record_key) FILTER (record_key LIKE 'spotify:%') AS spotify_ids,
            count(DISTINCT record_key) FILTER (record_key LIKE 'deezer:%') AS deezer_ids,
            bool_or(charted) AS charted,
            min(best_position) AS best_position
        FROM records
        GROUP BY song_key
    )
    LEFT JOIN (SELECT song_key, min({title: title, artist: artist}) AS name FROM song_names GROUP BY song_key)
        USING (song_key)
    LEFT JOIN (
        SELECT song_key, count(*) AS video_count, sum(views) AS total_views, avg(engagement_rate) AS avg_engagement
        FROM song_videos JOIN videos USING (video_id)
        GROUP BY song_key
    ) USING (song_key)
)
