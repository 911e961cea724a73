SELECT
    youtube_genre,
    row_number() OVER (PARTITION BY youtube_genre ORDER BY max(trend_score) DESC, artist_name, track_title)::INTEGER
        AS position,
    track_title,
    artist_name,
    max(trend_score) AS best_trend_score
FROM {{tracks_silver}}
WHERE youtube_genre IS NOT NULL
GROUP BY youtube_genre, track_title, artist_name
QUALIFY position <= 10
