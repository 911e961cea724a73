SELECT year(release_date)::INTEGER AS release_year, avg(trend_score) AS avg_trend_score
FROM {{tracks_silver}}
WHERE release_date IS NOT NULL
GROUP BY ALL
