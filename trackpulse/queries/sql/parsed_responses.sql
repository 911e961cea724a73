-- Each response once, with its number of deliveries and its list, which is null if the response has failed.
WITH deliveries AS (
    SELECT 'deezer' AS platform, * FROM deezer_responses
    UNION ALL BY NAME SELECT 'spotify' AS platform, * FROM spotify_responses
    UNION ALL BY NAME SELECT 'youtube' AS platform, * FROM youtube_responses
),
lists (platform, endpoint, path) AS (
    VALUES
        ('deezer', 'chart', '$.tracks.data'),
        ('deezer', 'genre_artists', '$.data'),
        ('deezer', 'artist_top', '$.data'),
        ('deezer', 'album_tracks', '$.data'),
        ('spotify', 'album_search', '$.albums.items'),
        ('spotify', 'album_tracks', '$.items'),
        ('spotify', 'recommendations', '$.tracks'),
        ('youtube', 'search', '$.items'),
        ('youtube', 'videos', '$.items')
),
extracted AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, path) AS list
    FROM (SELECT *, count(*) AS deliveries FROM deliveries GROUP BY ALL)
    LEFT JOIN lists USING (platform, endpoint)
)
SELECT
    * EXCLUDE (body, path, list),
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
    CASE WHEN json_type(list) = 'ARRAY' THEN json_extract(list, '$[*]') END AS items
FROM extracted
