WITH RECURSIVE credits AS (
    SELECT
        run_id, request_no, pos,
        nullif(trim(translate(lower(unnest(item ->> '$.artists[*].name')), '()"-', ''), ' '), '') AS name
    FROM {{response_items}}
    WHERE platform = 'spotify' AND endpoint IN ('album_tracks', 'recommendations')
),
partners AS MATERIALIZED (
    SELECT DISTINCT a.name AS artist_name, b.name AS partner
    FROM credits AS a JOIN credits AS b USING (run_id, request_no, pos)
    WHERE a.name <> b.name
),
ranks AS (
    SELECT 0 AS iteration, artist_name, count(*) AS partner_count, count(*) OVER () AS artists, 1 / artists AS influence
    FROM partners
    GROUP BY artist_name
    UNION ALL
    SELECT iteration + 1, partner, count(*), artists, 0.15 / artists + 0.85 * sum(influence / partner_count)
    FROM ranks JOIN partners USING (artist_name)
    WHERE iteration < 20
    GROUP BY iteration, partner, artists
)
SELECT artist_name, partner_count, influence FROM ranks WHERE iteration = 20
