SELECT
    video_id,
    trim(translate(lower(genre), '()"-', ''), ' ') AS genre,
    TIMESTAMPTZ '2024-06-15 15:30:00+00' AS ingested_at
FROM {{resolve_video_genre}}
WHERE genre IS NOT NULL
