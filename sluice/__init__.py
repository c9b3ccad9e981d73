"""sluice: social-post and web-access-log analytics on Apache Spark.

The library is a set of DataFrame operators (``sluice.operators``), column
functions (``sluice.functions``), table and stream sources
(``sluice.sources``), Structured Streaming jobs (``sluice.streaming``) and
ready-made batch reports (``sluice.plans``).  Every operator is declared with
the DataFrame API so that Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
