WITH RECURSIVE pages AS (FROM {{spotify_pages}} WHERE endpoint = 'recommendations' AND page < 40),
pages_read AS (
    SELECT *, len(items) AS total FROM pages WHERE page = 0
    UNION ALL
    SELECT pages.*, last.total + len(pages.items)
    FROM pages_read AS last
    JOIN pages ON pages.run_id = last.run_id AND pages.request_key IS NOT DISTINCT FROM last.request_key
    WHERE pages.page = last.page + 1 AND last.total < 2000
)
SELECT
    run_id, request_key AS genre, page, pos,
    item ->> 'id' AS track_id,
    item ->> 'name' AS name,
    item ->> '$.artists[0].name' AS artist,
    (item ->> 'duration_ms')::BIGINT AS duration_ms,
    (item ->> 'popularity')::BIGINT AS popularity
FROM (SELECT *, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS item FROM pages_read)
