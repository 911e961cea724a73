SELECT album_id, name, artist, release_date, total_tracks, query
FROM (FROM spotify_search UNION ALL BY NAME FROM {{flatten_album_search}})
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY seq NULLS LAST, run_id, request_no, album_pos) = 1
