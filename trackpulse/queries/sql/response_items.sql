-- Every list item of every response, with its position from 0.
SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS item
FROM {{parsed_responses}}
