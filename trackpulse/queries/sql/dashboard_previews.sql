SELECT
    table_name, position::INTEGER AS position, total_rows,
    track_id, track_title, artist_name, album_name, release_date, duration_seconds, youtube_engagement_rate,
    youtube_genre, trend_score, virality_potential, analysis_date,
    track_count, genre, month, avg_engagement, avg_trend_score, query, album_id, search_query, total_tracks,
    strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m-%d %H:%M') AS ingested_at_formatted
FROM (
    -- A whole row sorts by its columns in order, nulls last.
    SELECT 'tracks_silver' AS table_name, row_number() OVER (ORDER BY trend_score DESC, whole) AS position,
        count(*) OVER () AS total_rows, *
    FROM {{filter_genres}} AS whole
    UNION ALL BY NAME
    SELECT 'artist_performance_gold' AS table_name,
        row_number() OVER (ORDER BY round(avg_trend_score, 9) DESC, whole) AS position,
        count(*) OVER () AS total_rows, *
    FROM {{artist_performance_gold}} AS whole
    UNION ALL BY NAME
    SELECT 'genre_trends_gold' AS table_name, row_number() OVER (ORDER BY month DESC, whole) AS position,
        count(*) OVER () AS total_rows, *
    FROM {{genre_trends_gold}} AS whole
    UNION ALL BY NAME
    SELECT 'spotify_tracks_bronze' AS table_name, row_number() OVER (ORDER BY whole) AS position,
        count(*) OVER () AS total_rows, *
    FROM {{spotify_tracks_bronze}} AS whole
    UNION ALL BY NAME
    SELECT 'spotify_search_bronze' AS table_name, row_number() OVER (ORDER BY whole) AS position,
        count(*) OVER () AS total_rows, *
    FROM {{spotify_search_bronze}} AS whole
)
WHERE position <= 20
