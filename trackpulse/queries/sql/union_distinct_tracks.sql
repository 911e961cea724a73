SELECT DISTINCT id, title, artist, album, link, duration, genre_id
FROM (FROM deezer_charts UNION ALL BY NAME FROM deezer_genres UNION ALL BY NAME FROM deezer_albums)
