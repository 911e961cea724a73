SELECT row_number() OVER (ORDER BY youtube_genre)::INTEGER AS position, youtube_genre
FROM {{tracks_silver}}
WHERE youtube_genre IS NOT NULL
GROUP BY youtube_genre
