SELECT
    artist_name,
    count(DISTINCT track_row) AS track_rows,
    count(DISTINCT track_row) FILTER (by_title) AS title_rows,
    count(DISTINCT track_row) FILTER (by_channel) AS channel_rows,
    count(*) FILTER (video_id IS NULL) AS unmatched_rows,
    count(video_id) AS pair_count
FROM {{numbered_matches}}
GROUP BY artist_name
