SELECT 'deezer_charts_bronze' AS table_name, 'bronze' AS layer, count(*) AS row_count
FROM {{deezer_charts_bronze}}
UNION ALL SELECT 'deezer_genre_bronze', 'bronze', count(*) FROM {{deezer_genre_bronze}}
UNION ALL SELECT 'spotify_search_bronze', 'bronze', count(*) FROM {{spotify_search_bronze}}
UNION ALL SELECT 'spotify_tracks_bronze', 'bronze', count(*) FROM {{spotify_tracks_bronze}}
UNION ALL SELECT 'youtube_clean_bronze', 'bronze', count(*) FROM {{youtube_clean_bronze}}
UNION ALL SELECT 'youtube_search_bronze', 'bronze', count(*) FROM {{youtube_search_bronze}}
UNION ALL SELECT 'tracks_silver', 'silver', count(*) FROM {{tracks_silver}}
UNION ALL SELECT 'artist_performance_gold', 'gold', count(*) FROM {{artist_performance_gold}}
UNION ALL SELECT 'genre_trends_gold', 'gold', count(*) FROM {{genre_trends_gold}}
