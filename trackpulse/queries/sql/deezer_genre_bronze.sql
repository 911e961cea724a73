SELECT
    id AS deezer_genre_id,
    translate(lower(title), '()"-', '') AS track_title,
    translate(lower(artist), '()"-', '') AS artist_name,
    translate(lower(album), '()"-', '') AS album_name,
    genre_id,
    try_cast(duration AS INTEGER) AS duration_seconds,
    TIMESTAMPTZ '2024-06-15 15:30:00+00' AS ingested_at
FROM deezer_genres
WHERE id IS NOT NULL AND title IS NOT NULL AND artist IS NOT NULL
