SELECT id, title, artist, album, link, duration, genre_id
FROM (FROM deezer_genres UNION ALL BY NAME FROM {{listed_top_tracks}})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC NULLS LAST, seq DESC) = 1
