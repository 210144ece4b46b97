"""dailyfacts: daily ranking data on Spark.

Ingests overlapping slices of a daily ranking from a JSON API fetch log,
reconciles them into one deduplicated ranking per day, keeps an attribute
dimension across days, fills gaps from that dimension as of each day, and
publishes day-partitioned Parquet that is safe to reload, as one batch
backfill or incrementally with Structured Streaming.

Transforms are plain functions DataFrame -> DataFrame that chain with
``DataFrame.transform``; jobs in :mod:`dailyfacts.plans` add the I/O.
"""

__all__ = ["schemas", "tables", "session"]
