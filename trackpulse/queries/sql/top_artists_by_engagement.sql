SELECT
    row_number() OVER (ORDER BY round(avg_engagement, 9) DESC NULLS LAST, artist_name)::INTEGER AS position,
    artist_name,
    avg_engagement
FROM {{artist_performance_gold}}
QUALIFY position <= 15
