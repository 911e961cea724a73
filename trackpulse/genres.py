"""The genres that the collectors search for."""

# Search terms in priority order: a video found under multiple genres is assigned the first one listed.
SEARCH_GENRES = (
    "pop",
    "electronic",
    "heavy metal",
    "country",
    "jazz",
    "hip hop",
    "classical",
    "folk",
    "rock",
    "reggae",
    "blues",
    "r&b",
)
