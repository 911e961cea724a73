WITH albums AS (
    SELECT
        album_id,
        trim(translate(lower(name), '()"-', ''), ' ') AS album_name,
        trim(translate(lower(artist), '()"-', ''), ' ') AS artist_name,
        total_tracks
    FROM spotify_search
    WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY seq) = 1
)
SELECT
    albums.*,
    count(DISTINCT track_id) AS stored_tracks,
    total_tracks - least(total_tracks, stored_tracks) AS missing_tracks
FROM albums LEFT JOIN {{spotify_tracks_bronze}} USING (album_name, artist_name)
GROUP BY albums.album_id, albums.album_name, albums.artist_name, albums.total_tracks
