SELECT
    unnest(['likes', 'comment_count', 'views']) AS metric,
    unnest([coalesce(sum(likes), 0), coalesce(sum(comment_count), 0), coalesce(sum(views), 0)])::BIGINT AS total
FROM {{youtube_clean_bronze}}
