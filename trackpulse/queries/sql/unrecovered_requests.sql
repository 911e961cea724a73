SELECT platform, run_id, endpoint, request_key, page, count(*) AS attempts, max(fetched_at) AS last_attempt_at
FROM {{parsed_responses}}
GROUP BY platform, run_id, endpoint, request_key, page
HAVING bool_and(items IS NULL)
