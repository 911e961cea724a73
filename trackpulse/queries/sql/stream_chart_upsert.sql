FROM {{deezer_charts_ingest}}
