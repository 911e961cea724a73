WITH songs AS (
    SELECT
        artist_name,
        bool_or(platform = 1) AS in_spotify,
        bool_or(platform = 2) AS in_charts,
        bool_or(platform = 3) AS in_genres
    FROM (
        SELECT track_title, artist_name, 1 AS platform FROM {{spotify_tracks_bronze}}
        UNION ALL SELECT track_title, artist_name, 2 FROM {{deezer_charts_bronze}}
        UNION ALL SELECT track_title, artist_name, 3 FROM {{deezer_genre_bronze}}
    )
    WHERE track_title IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY track_title, artist_name
)
SELECT in_spotify, in_charts, in_genres, count(*) AS song_count, count(DISTINCT artist_name) AS artist_count
FROM songs
GROUP BY ALL
