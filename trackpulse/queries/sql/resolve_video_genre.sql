SELECT video_id, genre
FROM youtube_search_cache
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY
        -- The search genres in priority order.
        list_position(
            ['pop', 'electronic', 'heavy metal', 'country', 'jazz', 'hip hop', 'classical', 'folk', 'rock',
             'reggae', 'blues', 'r&b'],
            genre
        ) NULLS LAST,
        genre NULLS LAST
) = 1
