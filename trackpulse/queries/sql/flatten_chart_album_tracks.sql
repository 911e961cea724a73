SELECT * EXCLUDE (endpoint, request_key)
FROM {{deezer_track_items}}
WHERE endpoint = 'album_tracks' AND request_key IN {{distinct_chart_albums}}
