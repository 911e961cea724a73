SELECT
    rank() OVER (ORDER BY trend_score DESC) AS trend_rank,
    track_id, track_title, artist_name, youtube_genre, trend_score, analysis_date
FROM {{tracks_silver}}
