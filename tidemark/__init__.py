"""tidemark: keep tables in step with their sources on Spark.

Full loads, watermark-based incremental loads and change-data-capture loads, with the
parts they are made of — net-change computation, keyed merges, a checkpoint table
that makes reruns safe, constraint checks and source-to-target reconciliation — as
DataFrame operators and restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
