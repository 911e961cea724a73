"""Cross-platform music analytics on Apache Spark.

Landed Spotify, Deezer and YouTube responses are merged into raw tables, modelled in bronze, silver and gold
layers, and aggregated into engagement and trend reports. See the README for the package layout.
"""

__version__ = "0.1.0"
