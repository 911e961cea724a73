SELECT virality_potential, youtube_genre, count(*) AS row_count
FROM {{tracks_silver}}
WHERE youtube_genre IS NOT NULL
GROUP BY ALL
