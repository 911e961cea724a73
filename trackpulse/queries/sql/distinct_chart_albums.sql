SELECT DISTINCT album FROM {{deezer_charts_ingest}} WHERE album IS NOT NULL
