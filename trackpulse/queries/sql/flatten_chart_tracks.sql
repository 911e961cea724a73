SELECT * EXCLUDE (endpoint, request_key) FROM {{deezer_track_items}} WHERE endpoint = 'chart'
