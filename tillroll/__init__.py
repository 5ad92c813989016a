"""tillroll: retail transaction analytics on Spark.

Raw point-of-sale lines, the product catalog and the household roster are
extracted against declared contracts, cleaned, enriched and rolled up to
baskets and households with Spark DataFrame operations.  Every operator is a
lazy ``DataFrame -> DataFrame`` function; only extraction gates, sinks and
jobs start Spark jobs.
"""

__version__ = "0.1.0"
