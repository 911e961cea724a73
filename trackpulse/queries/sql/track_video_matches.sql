SELECT
    track_id, track_title, artist_name, album_name, release_date, duration_seconds, is_on_deezer_charts,
    video_id, engagement_rate AS youtube_engagement_rate, genre AS youtube_genre
FROM {{numbered_matches}}
LEFT JOIN {{youtube_search_bronze}} USING (video_id)
