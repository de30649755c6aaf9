"""Batch analytics for a taxi-trip data lake on Apache Spark.

The package lands monthly trip deliveries (bronze), cleans them (silver),
rolls them up per day (gold), merges the days into a warehouse table and
derives trend and KPI tables, with data-quality checks. Everything is a
DataFrame transformation that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
