SELECT
    'deezer_charts' AS table_name,
    count(*) AS total_rows,
    0::BIGINT AS rejected_rows,
    count(id) - count(DISTINCT id) AS repeated_id_rows,
    0::BIGINT AS bad_date_rows
FROM deezer_charts
UNION ALL
SELECT 'deezer_genres', count(*), count(*) - count(id || title || artist), count(id) - count(DISTINCT id), 0
FROM deezer_genres
UNION ALL
SELECT
    'spotify_search', count(*), count(*) - count(album_id || artist), count(album_id) - count(DISTINCT album_id),
    count(release_date) - count({{parsed_release_date}})
FROM spotify_search
UNION ALL
SELECT
    'spotify_tracks', count(*), count(*) - count(track_id || name || artist),
    count(track_id) - count(DISTINCT track_id), count(release_date) - count({{parsed_release_date}})
FROM spotify_tracks
UNION ALL
SELECT
    'youtube_videos', count(*), count(*) - count(video_id || channel_id),
    count(video_id) - count(DISTINCT video_id), 0
FROM youtube_videos
UNION ALL
SELECT
    'youtube_search_cache', count(*), count(*) - count(video_id || genre),
    count(video_id) - count(DISTINCT video_id), 0
FROM youtube_search_cache
