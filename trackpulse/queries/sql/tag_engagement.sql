SELECT
    tag,
    count(*) AS video_count,
    count(DISTINCT channel_id) AS channel_count,
    sum(views)::BIGINT AS total_views,
    avg(engagement_rate) AS avg_engagement
FROM (
    SELECT DISTINCT
        video_id, channel_id, views, engagement_rate, trim(lower(unnest(string_split(tags, ','))), ' ') AS tag
    FROM {{youtube_clean_bronze}}
)
WHERE tag <> ''
GROUP BY tag
