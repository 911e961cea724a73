SELECT
    floor(days / 7)::INTEGER AS week_offset,
    count(*) AS video_count,
    sum(views)::BIGINT AS total_views,
    avg(engagement_rate) AS avg_engagement
FROM (
    SELECT views, engagement_rate, published_at::DATE - release_date AS days
    FROM {{youtube_clean_bronze}} JOIN {{spotify_search_bronze}} ON channel_title = artist_name
    WHERE days IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY abs(days), release_date) = 1
)
GROUP BY ALL
