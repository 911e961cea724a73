SELECT year(published_at)::INTEGER AS year, count(*) AS video_count
FROM {{youtube_clean_bronze}}
WHERE published_at IS NOT NULL
GROUP BY ALL
