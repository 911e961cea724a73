WITH previous AS (
    SELECT
        artist_name,
        avg_trend_score AS previous_score,
        rank() OVER (ORDER BY round(avg_trend_score, 9) DESC) AS previous_rank
    FROM {{artist_performance_gold}}
),
latest AS (
    SELECT
        artist_name,
        avg_trend_score AS current_score,
        rank() OVER (ORDER BY round(avg_trend_score, 9) DESC) AS current_rank
    FROM {{daily_refresh}}
)
SELECT
    artist_name, previous_score, current_score, previous_rank, current_rank,
    previous_rank - current_rank AS rank_gain,
    CASE
        WHEN previous_rank IS NULL THEN 'new'
        WHEN current_rank IS NULL THEN 'gone'
        WHEN previous_rank > current_rank THEN 'up'
        WHEN previous_rank < current_rank THEN 'down'
        ELSE 'same'
    END AS movement
FROM previous FULL JOIN latest USING (artist_name)
