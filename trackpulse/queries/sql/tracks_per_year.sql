SELECT year(release_date)::INTEGER AS year, count(*) AS track_count
FROM {{spotify_tracks_bronze}}
WHERE release_date IS NOT NULL
GROUP BY ALL
