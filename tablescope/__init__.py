"""tablescope: profile large tables and mine text collections with Spark.

The package is a set of plain functions from DataFrames to DataFrames:

- ``tablescope.functions``: column expressions (text cleaning, tokens, dates, labels).
- ``tablescope.operators``: table operators (profiles, quantiles, outliers, charts'
  tables, correlation, feature preparation, naive Bayes, TF-IDF, k-means).
- ``tablescope.sources``: readers and writers (Parquet tables, CSV files, upload folders).
- ``tablescope.streaming``: incremental jobs on Structured Streaming.
- ``tablescope.plans``: end-to-end jobs over a folder of tables, one per report.

The caller owns the SparkSession; nothing here changes its settings.
"""

__version__ = "0.1.0"
