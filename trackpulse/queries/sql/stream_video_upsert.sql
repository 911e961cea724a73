FROM {{youtube_videos_ingest}}
