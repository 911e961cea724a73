SELECT
    video_id, channel_id,
    lower(title) AS video_title,
    lower(channel_title) AS channel_title,
    make_timestamp(epoch_us(published_at)) AS published_at,
    duration_seconds, views, likes, comment_count, tags, engagement_rate,
    TIMESTAMPTZ '2024-06-15 15:30:00+00' AS ingested_at
FROM {{clean_videos}}
WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
