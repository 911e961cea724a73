WITH merged AS {{merge_search_cache}}
FROM (WITH youtube_search_cache AS (FROM merged) FROM {{resolve_video_genre}})
