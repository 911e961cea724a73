SELECT
    artist_name,
    count(DISTINCT track_id) AS track_count,
    sum(youtube_engagement_rate) / nullif(count(youtube_engagement_rate), 0) AS avg_engagement,
    sum(trend_score) / count(*) AS avg_trend_score
FROM {{tracks_silver}}
GROUP BY ALL
