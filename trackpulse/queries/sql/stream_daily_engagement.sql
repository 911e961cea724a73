SELECT
    fetch_day,
    count(*) AS fetch_count,
    sum(views)::BIGINT AS total_views,
    avg((likes + favorite_count + comment_count) / if(views = 0, 1, views)) AS avg_engagement
FROM {{video_fetches}}
GROUP BY fetch_day
