WITH RECURSIVE pages AS (FROM {{spotify_pages}} WHERE endpoint = 'album_tracks'),
pages_read AS (
    FROM pages WHERE page = 0
    UNION ALL
    SELECT pages.*
    FROM pages_read AS last JOIN pages USING (run_id, request_key)
    WHERE pages.page = last.page + 1 AND len(last.items) >= 50
),
tracks AS (
    SELECT run_id, request_key, page, (generate_subscripts(items, 1) - 1)::INTEGER AS track_pos, unnest(items) AS item
    FROM pages_read
)
SELECT
    albums.run_id, request_no, album_pos, page, track_pos,
    item ->> 'id' AS track_id,
    item ->> 'name' AS name,
    item ->> '$.artists[0].name' AS artist,
    albums.name AS album,
    release_date,
    (item ->> 'duration_ms')::BIGINT AS duration_ms,
    (item ->> 'popularity')::BIGINT AS popularity,
    query
FROM {{flatten_album_search}} AS albums
JOIN tracks ON tracks.run_id = albums.run_id AND tracks.request_key = albums.album_id
