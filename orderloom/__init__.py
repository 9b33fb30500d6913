"""Order fulfilment analytics on Apache Spark.

Loads raw order exports into a validated star schema, which feeds reports, SQL views, dashboard measures
and a late-delivery model. Run ``python -m orderloom --list`` to list all jobs.
"""

__version__ = "0.1.0"
