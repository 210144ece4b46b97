"""Gapless row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyfacts.llm.storage import stored


def numbered(rows: DataFrame, by: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, counting from 0 within each ``by``, and ``of``, the rows that it has.

    ``by`` columns must not be null. Rows are numbered by ``order``, nulls
    first, else as they are read. Each task numbers its own stretch of rows;
    the rows of the stretches before it, one count per stretch and group, give
    its first number. The rows are written once, so that a lost executor
    doesn't change who gets which number. ``rows`` may have any columns but
    ``place``, ``of``, ``_part`` and ``_row``.
    """
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    if order:
        rows = rows.repartitionByRange(*by, *order, "_row")
    kept = stored(rows.withColumn("_part", F.spark_partition_id()), "numbered")
    whole = Window.partitionBy(*by)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = kept.groupBy(*by, "_part").agg(F.count("*").alias("_n"))
    stretches = stretches.select(*by, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("of"))
    within = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order, "_row")) - 1
    placed = kept.withColumn("place", within).join(stretches, [*by, "_part"])
    return placed.withColumn("place", F.col("_before") + F.col("place")).drop("_part", "_row", "_before")
