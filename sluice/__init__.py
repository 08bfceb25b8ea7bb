"""sluice: batch and streaming ingestion of user records on Apache Spark.

Land text files and sharded record streams as headerless CSV in stamped
folders; decode, parse, validate and format user records; audit streams and
their consumers.  Start with :mod:`sluice.plans.jobs`.
"""

__version__ = "0.1.0"
