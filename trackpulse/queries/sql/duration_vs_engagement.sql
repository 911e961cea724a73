SELECT duration_seconds, youtube_engagement_rate, youtube_genre, track_title, artist_name FROM {{tracks_silver}}
