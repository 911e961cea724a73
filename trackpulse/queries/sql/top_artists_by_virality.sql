WITH tracks AS (
    SELECT artist_name, bool_or(virality_potential = 'High') AS high, bool_or(virality_potential = 'Medium') AS medium
    FROM {{tracks_silver}}
    WHERE track_id IS NOT NULL
    GROUP BY artist_name, track_id
),
artists AS (
    SELECT
        artist_name,
        count(*) FILTER (high) AS high_tracks,
        count(*) FILTER (medium AND NOT high) AS medium_tracks,
        count(*) FILTER (NOT medium AND NOT high) AS low_tracks
    FROM tracks
    GROUP BY artist_name
)
SELECT row_number() OVER (ORDER BY high_tracks DESC, medium_tracks DESC, artist_name)::INTEGER AS position, *
FROM artists
QUALIFY position <= 15
