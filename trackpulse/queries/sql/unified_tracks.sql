WITH paired AS (
    SELECT
        coalesce(s.track_id, c.deezer_chart_id::VARCHAR, g.deezer_genre_id::VARCHAR) AS track_id,
        track_title,
        artist_name,
        coalesce(s.album_name, c.album_name, g.album_name) AS album_name,
        s.release_date,
        coalesce(s.duration_seconds, c.duration_seconds, g.duration_seconds) AS duration_seconds,
        (c.deezer_chart_id IS NOT NULL)::INTEGER AS is_on_deezer_charts
    FROM {{spotify_tracks_bronze}} AS s
    FULL JOIN {{deezer_charts_bronze}} AS c USING (track_title, artist_name)
    FULL JOIN {{deezer_genre_bronze}} AS g USING (track_title, artist_name)
)
SELECT paired.* REPLACE (coalesce(paired.release_date, albums.release_date) AS release_date)
FROM paired
LEFT JOIN {{spotify_search_bronze}} AS albums
    ON albums.search_query = paired.album_name AND albums.artist_name = paired.artist_name
WHERE track_title IS NOT NULL
