SELECT track_id, name, artist, album, release_date, duration_ms, popularity, query
FROM (FROM spotify_tracks UNION ALL BY NAME FROM {{flatten_album_tracks}})
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY seq NULLS LAST, run_id, request_no, album_pos, page, track_pos
) = 1
