"""Batch analytics for traffic-crash exports on Spark.

Raw crash and people exports are staged, cleaned, joined into a typed
incident fact table and reported on, all as DataFrame jobs that Spark
plans, partitions and runs across a cluster.
"""

__version__ = "0.1.0"
