SELECT
    row_number() OVER (ORDER BY count(*) DESC, artist_name)::INTEGER AS position,
    artist_name,
    count(*) AS track_count
FROM {{spotify_tracks_bronze}}
GROUP BY artist_name
QUALIFY position <= 10
