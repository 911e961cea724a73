-- The track fields of every Deezer list item.
SELECT
    endpoint, request_key, run_id, request_no, pos,
    (item ->> 'id')::BIGINT AS id,
    item ->> 'title' AS title,
    item ->> '$.artist.name' AS artist,
    item ->> '$.album.title' AS album,
    item ->> 'link' AS link,
    (item ->> 'duration')::BIGINT AS duration
FROM {{response_items}}
WHERE platform = 'deezer'
