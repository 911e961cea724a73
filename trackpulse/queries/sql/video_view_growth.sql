WITH days AS (
    SELECT video_id, fetch_day, views
    FROM {{video_fetches}}
    QUALIFY row_number() OVER (PARTITION BY video_id, fetch_day ORDER BY run_id DESC, request_no DESC, pos DESC) = 1
)
SELECT
    days.video_id,
    days.fetch_day,
    earlier.fetch_day AS previous_day,
    days.views,
    days.views - earlier.views AS views_gained,
    views_gained / (days.fetch_day - earlier.fetch_day) AS views_per_day
FROM days ASOF JOIN days AS earlier ON days.video_id = earlier.video_id AND days.fetch_day > earlier.fetch_day
