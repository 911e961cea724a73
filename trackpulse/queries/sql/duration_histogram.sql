WITH spread AS (
    SELECT duration_seconds::BIGINT AS value, min(value) OVER () AS low, max(value) OVER () - low AS width
    FROM {{spotify_tracks_bronze}}
    WHERE duration_seconds IS NOT NULL
)
SELECT bin, low + (bin - 1) * width / 50 AS lower_edge, low + bin * width / 50 AS upper_edge, count(*) AS track_count
FROM (SELECT *, if(width = 0, 1, least((value - low) * 50 // width + 1, 50))::INTEGER AS bin FROM spread)
GROUP BY ALL
