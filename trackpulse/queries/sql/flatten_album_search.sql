SELECT
    run_id, request_no, pos AS album_pos,
    item ->> 'id' AS album_id,
    item ->> 'name' AS name,
    item ->> '$.artists[0].name' AS artist,
    item ->> 'release_date' AS release_date,
    (item ->> 'total_tracks')::BIGINT AS total_tracks,
    request_key AS query
FROM {{response_items}}
WHERE platform = 'spotify' AND endpoint = 'album_search'
