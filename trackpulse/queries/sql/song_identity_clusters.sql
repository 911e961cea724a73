WITH RECURSIVE names AS (
    SELECT DISTINCT
        record_key, nullif(trim(track_title, ' '), '') AS title, nullif(trim(artist_name, ' '), '') AS artist
    FROM (
        SELECT 'spotify:' || track_id AS record_key, track_title, artist_name FROM {{spotify_tracks_bronze}}
        UNION ALL SELECT 'deezer:' || deezer_chart_id, track_title, artist_name FROM {{deezer_charts_bronze}}
        UNION ALL SELECT 'deezer:' || deezer_genre_id, track_title, artist_name FROM {{deezer_genre_bronze}}
    )
    WHERE record_key IS NOT NULL
),
links AS (SELECT a.record_key AS near, b.record_key AS far FROM names AS a JOIN names AS b USING (title, artist)),
reach AS (
    SELECT record_key, record_key AS reached FROM names
    UNION
    SELECT record_key, far FROM reach JOIN links ON near = reached
)
SELECT record_key, min(reached) AS song_key, count(*) AS song_size
FROM reach
GROUP BY record_key
