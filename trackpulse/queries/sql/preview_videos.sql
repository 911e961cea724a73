SELECT
    video_id, video_title, channel_title, published_at, engagement_rate,
    strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m-%d %H:%M') AS ingested_at_formatted,
    count(*) OVER () AS total_rows
FROM {{youtube_clean_bronze}}
ORDER BY video_id
LIMIT 20
