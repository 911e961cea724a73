-- The earliest successful response for each page.
SELECT endpoint, run_id, request_key, page, items
FROM {{parsed_responses}}
WHERE platform = 'spotify' AND items IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, run_id, request_key, page ORDER BY request_no) = 1
