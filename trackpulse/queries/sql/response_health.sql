SELECT
    platform,
    endpoint,
    fetch_day,
    count(*) AS responses,
    sum(deliveries - 1)::BIGINT AS extra_copies,
    count(*) - count(items) AS failed,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late,
    coalesce(sum(len(items)), 0)::BIGINT AS item_count
FROM {{parsed_responses}}
GROUP BY platform, endpoint, fetch_day
