SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INTEGER AS position, genre, count(*) AS video_count
FROM {{videos_with_genre}}
WHERE genre IS NOT NULL
GROUP BY genre
QUALIFY position <= 10
