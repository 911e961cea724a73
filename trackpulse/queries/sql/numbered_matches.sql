-- Each unified track row, under a number of its own, with every video that it matches and how, or with none.
WITH tracks AS MATERIALIZED (SELECT *, row_number() OVER () AS track_row FROM {{unified_tracks}}),
videos AS MATERIALIZED {{youtube_clean_bronze}},
pairs AS (
    SELECT track_row, video_id, engagement_rate, bool_or(by_title) AS by_title, bool_or(NOT by_title) AS by_channel
    FROM (
        SELECT track_row, video_id, engagement_rate, true AS by_title
        FROM tracks JOIN videos ON track_title = video_title
        UNION ALL
        SELECT track_row, video_id, engagement_rate, false
        FROM tracks JOIN videos ON artist_name = channel_title AND published_at <= release_date + INTERVAL 7 DAY
    )
    GROUP BY track_row, video_id, engagement_rate
)
FROM tracks LEFT JOIN pairs USING (track_row)
