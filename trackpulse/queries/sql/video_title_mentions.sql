WITH songs AS MATERIALIZED (
    SELECT DISTINCT
        track_title,
        artist_name,
        ' ' || nullif(array_to_string(regexp_extract_all(track_title, '[\p{L}\p{N}]+'), ' '), '') || ' ' AS title_words,
        ' ' || nullif(array_to_string(regexp_extract_all(artist_name, '[\p{L}\p{N}]+'), ' '), '') || ' ' AS artist_words
    FROM {{unified_tracks}}
),
videos AS MATERIALIZED (
    SELECT *, ' ' || array_to_string(regexp_extract_all(video_title, '[\p{L}\p{N}]+'), ' ') || ' ' AS video_words
    FROM {{youtube_clean_bronze}}
),
named AS MATERIALIZED (
    FROM videos JOIN (SELECT DISTINCT artist_words FROM songs) ON contains(video_words, artist_words)
)
SELECT video_id, track_title, artist_name, engagement_rate
FROM named JOIN songs USING (artist_words)
WHERE contains(video_words, title_words)
