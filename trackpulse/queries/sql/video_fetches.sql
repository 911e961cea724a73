-- Every complete item of a response with video details, with the day of its request.
WITH complete AS (
    SELECT
        *,
        item ->> '$.snippet.publishedAt' AS published,
        item ->> '$.contentDetails.duration' AS duration,
        regexp_extract(
            duration,
            '^(P)(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?$',
            ['valid', 'weeks', 'days', 'hours', 'minutes', 'seconds']
        ) AS part
    FROM {{response_items}}
    WHERE platform = 'youtube' AND endpoint = 'videos'
        AND list_count(item ->> [
            '$.id', '$.snippet.title', '$.snippet.channelId', '$.snippet.channelTitle', '$.snippet.publishedAt',
            '$.snippet.thumbnails', '$.contentDetails.duration', '$.statistics'
        ]) = 8
)
SELECT
    run_id, request_no, pos, fetch_day,
    item ->> 'id' AS video_id,
    item ->> '$.snippet.title' AS title,
    item ->> '$.snippet.channelId' AS channel_id,
    item ->> '$.snippet.channelTitle' AS channel_title,
    try_cast(published || if(regexp_matches(published, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ) AS published_at,
    CASE WHEN part.valid = 'P' AND duration[-1] NOT IN ('P', 'T') THEN
        ('0' || part.weeks)::DOUBLE * 604800 + ('0' || part.days)::DOUBLE * 86400
        + ('0' || part.hours)::DOUBLE * 3600 + ('0' || part.minutes)::DOUBLE * 60 + ('0' || part.seconds)::DOUBLE
    END AS duration_seconds,
    coalesce(try_cast(item ->> '$.statistics.viewCount' AS BIGINT), 0) AS views,
    coalesce(try_cast(item ->> '$.statistics.likeCount' AS BIGINT), 0) AS likes,
    coalesce(try_cast(item ->> '$.statistics.favoriteCount' AS BIGINT), 0) AS favorite_count,
    coalesce(try_cast(item ->> '$.statistics.commentCount' AS BIGINT), 0) AS comment_count,
    coalesce(array_to_string(item ->> '$.snippet.tags[*]', ','), '') AS tags,
    coalesce(item ->> '$.snippet.thumbnails.maxres.url', '') AS thumbnail_url
FROM complete
