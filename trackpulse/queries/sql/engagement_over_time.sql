WITH videos AS (
    SELECT genre, date_trunc('month', published_at)::DATE AS month, engagement_rate
    FROM {{videos_with_genre}}
    WHERE published_at IS NOT NULL
)
SELECT
    months.genre,
    months.month,
    count(*) FILTER (videos.month = months.month) AS video_count,
    avg(engagement_rate) FILTER (videos.month = months.month) AS avg_engagement,
    avg(engagement_rate) FILTER (videos.month = months.month - INTERVAL 1 MONTH) AS previous_avg_engagement,
    avg(engagement_rate) AS rolling_avg_engagement
FROM (SELECT DISTINCT genre, month FROM videos) AS months
JOIN videos
    ON videos.genre IS NOT DISTINCT FROM months.genre
    AND videos.month BETWEEN months.month - INTERVAL 2 MONTH AND months.month
GROUP BY months.genre, months.month
