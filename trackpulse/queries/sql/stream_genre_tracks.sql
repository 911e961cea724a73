FROM {{deezer_genres_ingest}}
