WITH spread AS (
    SELECT total_tracks::BIGINT AS value, min(value) OVER () AS low, max(value) OVER () - low AS width
    FROM {{spotify_search_bronze}}
    WHERE total_tracks IS NOT NULL
)
SELECT bin, low + (bin - 1) * width / 20 AS lower_edge, low + bin * width / 20 AS upper_edge, count(*) AS album_count
FROM (SELECT *, if(width = 0, 1, least((value - low) * 20 // width + 1, 20))::INTEGER AS bin FROM spread)
GROUP BY ALL
