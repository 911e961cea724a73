SELECT DISTINCT video_id, genre
FROM (FROM youtube_search_cache UNION ALL BY NAME FROM {{flatten_video_search}})
WHERE video_id IS NOT NULL
