WITH selected AS MATERIALIZED {{filter_genres}}
SELECT 'top_video_genres' AS extract_name, count(*) AS row_count FROM {{top_video_genres}}
UNION ALL SELECT 'top_channels', count(*) FROM {{top_channels}}
UNION ALL SELECT 'video_metric_totals', count(*) FROM {{video_metric_totals}}
UNION ALL SELECT 'videos_per_year', count(*) FROM {{videos_per_year}}
UNION ALL SELECT 'top_track_artists', count(*) FROM {{top_track_artists}}
UNION ALL SELECT 'duration_histogram', count(*) FROM {{duration_histogram}}
UNION ALL SELECT 'tracks_per_year', count(*) FROM {{tracks_per_year}}
UNION ALL SELECT 'top_searched_artists', count(*) FROM {{top_searched_artists}}
UNION ALL SELECT 'album_size_histogram', count(*) FROM {{album_size_histogram}}
UNION ALL SELECT 'available_genres', count(*) FROM {{available_genres}}
UNION ALL SELECT 'top_artists_by_trend', count(*) FROM {{top_artists_by_trend}}
UNION ALL SELECT 'track_count_vs_engagement', count(*) FROM {{track_count_vs_engagement}}
UNION ALL SELECT 'genre_engagement_vs_trend', count(*) FROM {{genre_engagement_vs_trend}}
UNION ALL SELECT 'trend_by_genre', count(DISTINCT youtube_genre) FROM selected
UNION ALL SELECT 'top_artists_by_engagement', least(count(DISTINCT artist_name), 15) FROM selected
UNION ALL SELECT 'trend_by_release_year', count(DISTINCT year(release_date)) FROM selected
UNION ALL SELECT 'virality_by_genre', count(DISTINCT (virality_potential, youtube_genre)) FROM selected
UNION ALL SELECT 'duration_vs_engagement', count(*) FROM selected
