"""solestat: per-customer purchase analytics on Apache Spark.

The library turns purchase tables into one summary row per customer (usual
name and its variants, first date, count, mean price, best and worst rated
purchases, the best star purchase and the circle designs of customers who
never bought a star), keeps mergeable partial summaries for arriving
batches and streams, profiles and validates the purchase data, and
generates synthetic purchases at scale.

Every operator takes and returns DataFrames and is built from Spark SQL
built-in expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
