FROM {{youtube_search_ingest}}
