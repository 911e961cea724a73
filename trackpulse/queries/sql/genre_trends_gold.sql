SELECT
    youtube_genre AS genre,
    make_date(year(analysis_date), month(analysis_date), 1) AS month,
    sum(youtube_engagement_rate) / nullif(count(youtube_engagement_rate), 0) AS avg_engagement,
    sum(trend_score) / count(*) AS avg_trend_score
FROM {{tracks_silver}}
GROUP BY ALL
