SELECT
    * EXCLUDE (is_on_deezer_charts, video_id),
    100 * ifnull(youtube_engagement_rate, 0) AS trend_score,
    if(
        youtube_engagement_rate > 0.02,
        if(youtube_engagement_rate > 0.05 AND DATE '2024-06-15' - release_date <= 30, 'High', 'Medium'),
        'Low'
    ) AS virality_potential,
    DATE '2024-06-15' AS analysis_date
FROM {{track_video_matches}}
WHERE NOT (contains(track_title, 'drop t') OR starts_with(track_title, '$') OR contains(artist_name, 'electronic'))
