SELECT
    channel_id,
    first(channel_title ORDER BY views DESC, video_id) AS channel_title,
    count(*) AS video_count,
    sum(views)::BIGINT AS total_views,
    avg(engagement_rate) AS avg_engagement,
    median(engagement_rate) AS median_engagement,
    first(video_id ORDER BY views DESC, video_id) AS top_video_id
FROM {{youtube_clean_bronze}}
GROUP BY channel_id
