"""storepulse: retail sales analytics on Apache Spark.

Cleans raw till exports into a typed sales fact table, answers the merchandising,
branch and customer reports over it, derives the dashboard measures, exports
everything as files for BI tools, and does the same incrementally with
Structured Streaming.
"""

__version__ = "0.1.0"
