SELECT
    row_number() OVER (ORDER BY count(*) DESC, artist_name)::INTEGER AS position,
    artist_name,
    count(*) AS album_count
FROM {{spotify_search_bronze}}
GROUP BY artist_name
QUALIFY position <= 10
