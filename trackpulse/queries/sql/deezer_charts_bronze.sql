SELECT
    id AS deezer_chart_id,
    translate(lower(title), '()"-', '') AS track_title,
    translate(lower(artist), '()"-', '') AS artist_name,
    translate(lower(album), '()"-', '') AS album_name,
    try_cast(duration AS INTEGER) AS duration_seconds,
    TIMESTAMPTZ '2024-06-15 15:30:00+00' AS ingested_at
FROM deezer_charts
