FROM {{genre_trends_gold}}
UNION ALL
SELECT youtube_genre, DATE '2024-07-01', avg(youtube_engagement_rate), avg(trend_score)
FROM {{merged_silver}}
GROUP BY youtube_genre
