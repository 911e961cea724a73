SELECT
    track_id,
    trim(translate(lower(name), '()"-', ''), ' ') AS track_title,
    trim(translate(lower(artist), '()"-', ''), ' ') AS artist_name,
    trim(translate(lower(album), '()"-', ''), ' ') AS album_name,
    {{parsed_release_date}} AS release_date,
    try_cast(duration_ms // 1000 AS INTEGER) AS duration_seconds,
    trim(lower(query), ' ') AS query,
    TIMESTAMPTZ '2024-06-15 15:30:00+00' AS ingested_at
FROM spotify_tracks
WHERE track_id IS NOT NULL AND name IS NOT NULL AND artist IS NOT NULL
