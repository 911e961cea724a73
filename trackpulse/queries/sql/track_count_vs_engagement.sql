SELECT artist_name, track_count, avg_engagement FROM {{artist_performance_gold}}
