WITH merged AS (
    FROM (FROM youtube_videos UNION ALL BY NAME FROM {{flatten_videos}})
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY run_id DESC NULLS LAST, request_no DESC, pos DESC) = 1
)
FROM (WITH youtube_videos AS (FROM merged) FROM {{video_engagement}})
