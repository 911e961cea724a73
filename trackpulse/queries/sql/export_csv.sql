SELECT
    nullif(track_id, '') AS track_id,
    nullif(name, '') AS name,
    nullif(artist, '') AS artist,
    nullif(album, '') AS album,
    nullif(release_date, '') AS release_date,
    duration_ms,
    popularity,
    nullif(query, '') AS query
FROM spotify_tracks
