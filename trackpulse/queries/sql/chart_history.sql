WITH RECURSIVE days AS (
    SELECT (item ->> 'id')::BIGINT AS id, fetch_day AS day, min(pos) + 1 AS position
    FROM {{response_items}}
    WHERE platform = 'deezer' AND endpoint = 'chart' AND (item ->> 'id') IS NOT NULL
    GROUP BY ALL
),
stays AS (
    SELECT id, day, 1 AS length FROM days
    UNION ALL
    SELECT id, days.day, length + 1 FROM stays JOIN days USING (id) WHERE days.day = stays.day + 1
)
SELECT
    id,
    min(day) AS first_day,
    max(day) AS last_day,
    count(DISTINCT day)::INTEGER AS days_on_chart,
    min(position) AS best_position,
    max(length) AS longest_streak
FROM days JOIN stays USING (id, day)
GROUP BY id
