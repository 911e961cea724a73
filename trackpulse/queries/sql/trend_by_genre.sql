SELECT youtube_genre, avg(trend_score) AS avg_trend_score
FROM {{tracks_silver}}
WHERE youtube_genre IS NOT NULL
GROUP BY ALL
