FROM {{spotify_albums_ingest}}
