SELECT video_id, video_title, channel_title, genre, views, engagement_rate
FROM {{videos_with_genre}}
ANTI JOIN {{track_video_matches}} USING (video_id)
WHERE engagement_rate > 0.05
