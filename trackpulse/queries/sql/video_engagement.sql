SELECT
    video_id, title, channel_id, channel_title, published_at, duration_seconds,
    views, likes, favorite_count, comment_count, tags, thumbnail_url,
    (likes + favorite_count + comment_count) / if(views = 0, 1, views) AS engagement_rate
FROM youtube_videos
