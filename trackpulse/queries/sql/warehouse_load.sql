WITH youtube_search AS {{resolve_video_genre}}, youtube_videos_clean AS {{clean_videos}}
SELECT
    'deezer_charts' AS table_name,
    (SELECT count(*) FROM deezer_charts) AS row_count,
    string_agg(column_name, ',' ORDER BY column_name) AS column_names
FROM (DESCRIBE FROM deezer_charts)
UNION ALL
SELECT 'deezer_genres', (SELECT count(*) FROM deezer_genres),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM deezer_genres)
UNION ALL
SELECT 'spotify_search', (SELECT count(*) FROM spotify_search),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM spotify_search)
UNION ALL
SELECT 'spotify_tracks', (SELECT count(*) FROM spotify_tracks),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM spotify_tracks)
UNION ALL
SELECT 'youtube_search', (SELECT count(*) FROM youtube_search),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM youtube_search)
UNION ALL
SELECT 'youtube_videos_clean', (SELECT count(*) FROM youtube_videos_clean),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM youtube_videos_clean)
