-- Every artist on a genre list with every top track delivered for that artist in the same run.
SELECT
    top.* EXCLUDE (endpoint, request_key),
    top.request_key AS artist_id,
    CASE WHEN regexp_full_match(listed.request_key, '[+-]?\d+') THEN try_cast(listed.request_key AS BIGINT) END
        AS genre_id,
    [top.run_id, listed.request_no, listed.pos, top.request_no, top.pos] AS place
FROM {{response_items}} AS listed
JOIN {{deezer_track_items}} AS top ON top.run_id = listed.run_id AND top.request_key = (listed.item ->> 'id')
WHERE listed.platform = 'deezer' AND listed.endpoint = 'genre_artists' AND top.endpoint = 'artist_top'
