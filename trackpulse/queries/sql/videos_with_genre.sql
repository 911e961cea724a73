-- Every bronze video with its genre, if it has one.
SELECT videos.*, genre
FROM {{youtube_clean_bronze}} AS videos
LEFT JOIN {{youtube_search_bronze}} USING (video_id)
