SELECT
    row_number() OVER (ORDER BY count(*) DESC, channel_title)::INTEGER AS position,
    channel_title,
    count(*) AS video_count
FROM {{youtube_clean_bronze}}
WHERE channel_title IS NOT NULL
GROUP BY channel_title
QUALIFY position <= 10
