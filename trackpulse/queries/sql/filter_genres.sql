FROM {{tracks_silver}} WHERE youtube_genre IN ('pop', 'rock', 'hip hop')
