SELECT *, charted_engagement / nullif(other_engagement, 0) AS lift
FROM (
    SELECT
        youtube_genre,
        count(*) FILTER (is_on_deezer_charts = 1) AS charted_rows,
        count(*) FILTER (is_on_deezer_charts = 0) AS other_rows,
        avg(youtube_engagement_rate) FILTER (is_on_deezer_charts = 1) AS charted_engagement,
        avg(youtube_engagement_rate) FILTER (is_on_deezer_charts = 0) AS other_engagement
    FROM {{track_video_matches}}
    WHERE video_id IS NOT NULL
    GROUP BY youtube_genre
)
