SELECT
    row_number() OVER (ORDER BY round(avg_trend_score, 9) DESC, artist_name)::INTEGER AS position,
    artist_name,
    avg_trend_score
FROM {{artist_performance_gold}}
QUALIFY position <= 15
