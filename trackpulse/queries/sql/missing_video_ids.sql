SELECT video_id FROM {{merge_search_cache}}
EXCEPT
SELECT video_id FROM youtube_videos
