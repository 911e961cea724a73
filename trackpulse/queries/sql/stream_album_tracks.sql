FROM {{spotify_tracks_ingest}}
