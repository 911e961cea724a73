SELECT * REPLACE (
    trim(regexp_replace(
        regexp_replace(regexp_replace(title, '[\t-\r\x1c-\x1f\x85\p{Z}]', ' ', 'g'), '[^\p{L}\p{N}_ .,!?-]', '', 'g'),
        ' +', ' ', 'g'
    ), ' ') AS title
)
FROM {{video_engagement}}
