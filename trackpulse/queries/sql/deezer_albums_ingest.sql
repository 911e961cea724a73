SELECT id, title, artist, album, link, duration
FROM (FROM deezer_albums UNION ALL BY NAME FROM {{flatten_chart_album_tracks}})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC NULLS LAST, request_no DESC, pos DESC, seq DESC) = 1
