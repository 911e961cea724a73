SELECT * EXCLUDE (fetch_day) FROM {{video_fetches}}
