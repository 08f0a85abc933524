"""laborpulse: labour-force survey analytics on Apache Spark.

The library loads survey microdata (one row per surveyed person and survey
wave) together with province, canton and month lookups, and answers the
usual questions asked of such a survey: cohort sizes by employment status,
income statistics and shares, crosstabs and pivot tables, rankings, decoded
tables, data-quality reports, curated latest-version tables and streaming
upkeep of those tables.

Every analysis is a plain function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans it and the work scales with the
cluster.  ``laborpulse.jobs`` holds one function per analysis that takes a
SparkSession and a folder of Parquet tables.
"""

__version__ = "0.1.0"
