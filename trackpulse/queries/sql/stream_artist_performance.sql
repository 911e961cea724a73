WITH new_videos AS MATERIALIZED {{youtube_videos_ingest}}
FROM (WITH youtube_videos AS (FROM new_videos) FROM {{artist_performance_gold}})
