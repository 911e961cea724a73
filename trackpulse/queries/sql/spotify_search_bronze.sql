SELECT
    album_id,
    trim(translate(lower(query), '()"-', ''), ' ') AS search_query,
    trim(translate(lower(artist), '()"-', ''), ' ') AS artist_name,
    {{parsed_release_date}} AS release_date,
    try_cast(total_tracks AS INTEGER) AS total_tracks,
    TIMESTAMPTZ '2024-06-15 15:30:00+00' AS ingested_at
FROM spotify_search
WHERE album_id IS NOT NULL AND artist IS NOT NULL
