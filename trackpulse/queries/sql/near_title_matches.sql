-- Two titles one edit apart, of 8 characters or more, agree in their first four or in their last four.
WITH titles AS (SELECT DISTINCT track_title FROM {{unified_tracks}} WHERE length(track_title) >= 8),
videos AS (SELECT video_id, video_title FROM {{youtube_clean_bronze}} WHERE length(video_title) >= 8),
candidates AS (
    FROM videos JOIN titles ON left(video_title, 4) = left(track_title, 4)
    UNION
    FROM videos JOIN titles ON right(video_title, 4) = right(track_title, 4)
),
places AS (
    SELECT
        *,
        (length(video_title) >= length(track_title))::INTEGER AS video_skip,
        (length(track_title) >= length(video_title))::INTEGER AS track_skip,
        unnest(range(greatest(length(video_title), length(track_title)))) AS kept
    FROM candidates
    WHERE video_title <> track_title AND abs(length(video_title) - length(track_title)) <= 1
        -- This distance counts bytes, of which a character has up to four.
        AND levenshtein(video_title, track_title) <= 4
)
SELECT DISTINCT video_id, track_title, video_title
FROM places
WHERE left(video_title, kept) = left(track_title, kept)
    AND substr(video_title, kept + 1 + video_skip) = substr(track_title, kept + 1 + track_skip)
