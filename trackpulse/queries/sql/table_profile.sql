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
SELECT 'deezer_albums', (SELECT count(*) FROM deezer_albums),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM deezer_albums)
UNION ALL
SELECT 'spotify_search', (SELECT count(*) FROM spotify_search),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM spotify_search)
UNION ALL
SELECT 'spotify_tracks', (SELECT count(*) FROM spotify_tracks),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM spotify_tracks)
UNION ALL
SELECT 'youtube_search_cache', (SELECT count(*) FROM youtube_search_cache),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM youtube_search_cache)
UNION ALL
SELECT 'youtube_videos', (SELECT count(*) FROM youtube_videos),
    string_agg(column_name, ',' ORDER BY column_name)
FROM (DESCRIBE FROM youtube_videos)
