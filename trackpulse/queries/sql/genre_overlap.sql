WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS videos
    FROM (
        SELECT DISTINCT video_id, trim(translate(lower(genre), '()"-', ''), ' ') AS genre
        FROM youtube_search_cache
        WHERE video_id IS NOT NULL AND genre IS NOT NULL
    )
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS shared_videos,
    count(*) / (a.videos + b.videos - count(*)) AS jaccard
FROM hits AS a JOIN hits AS b ON a.video_id = b.video_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.videos, b.videos
