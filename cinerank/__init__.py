"""cinerank: a Spark-native movie-ratings analytics and recommendation library.

Every operator is a function from DataFrames to DataFrames.  Sources read and
clean raw tables, operators compute catalog profiles, splits, statistics,
content vectors, factor models, blends and metrics, plans wire operators into
the end-to-end jobs a data team runs, and streaming holds the incremental
versions of the rating-log jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
