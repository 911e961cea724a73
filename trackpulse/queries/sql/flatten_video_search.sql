SELECT run_id, request_no, pos, item ->> '$.id.videoId' AS video_id, request_key AS genre
FROM {{response_items}}
WHERE platform = 'youtube' AND endpoint = 'search'
