SELECT
    run_id, place[2] AS genre_request_no, place[3] AS artist_pos, request_no, pos,
    artist_id, id, title, artist, album, link, duration, genre_id
FROM {{listed_top_tracks}}
