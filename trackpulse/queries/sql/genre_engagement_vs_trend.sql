FROM {{genre_trends_gold}}
