-- An expression: the date that the raw text in release_date stands for, if any.
CASE WHEN regexp_full_match(release_date, '\d{4}(-\d\d-\d\d)?') AND NOT starts_with(release_date, '0000')
    THEN try_cast(left(release_date || '-01-01', 10) AS DATE)
END
