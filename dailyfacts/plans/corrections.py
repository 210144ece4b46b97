"""Publishing slices that are fetched again, so that nothing outlives the rows it came from.

A slice of a day (one filter of the ranking) can be landed several times, and
its newest landing replaces the earlier ones as a whole. What only replaced
rows said has to go everywhere: from the merged day, from the dimension, and
from later days that were filled from it. A dimension that only takes minimums
can't forget, so a summary says how many landed rows support each movie's
attributes on each day. It is replaced along with a day's rows, and the
dimension is folded from it again.

Each step takes from the ledger what is still to be done. So a stopped run is
finished by the next one, with or without new landings, and landings can be
applied in any order and more than once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts import schemas
from dailyfacts.operators import dimension as dim_ops
from dailyfacts.operators.ledger import due_days
from dailyfacts.operators.reports import slice_name
from dailyfacts.plans import pipelines
from dailyfacts.plans.pipelines import Layout
from dailyfacts.session import new_run_dir
from dailyfacts.sources import storage

LANDED = T.StructType([*schemas.SLICES, T.StructField("slice", T.StringType())])
SUPPORT = T.StructType([f for f in schemas.SLICES if f.name in ("dt", "movieCd", *schemas.ATTRIBUTES)] + [T.StructField("landed_rows", T.LongType())])


def with_slice(rows: DataFrame) -> DataFrame:
    """Name each row's slice: the day's filter that it was fetched with."""
    return rows.withColumn("slice", slice_name(*(F.col(a) for a in schemas.ATTRIBUTES)))


def apply_landings(spark: SparkSession, layout: Layout, landings: DataFrame | None, prior: DataFrame | None, feed: str | None = None) -> list[str]:
    """Publish ``landings`` (rows of slices) in place of earlier ones; returns the days enriched anew.

    ``prior`` is the dimension from before all landings; its values stay.
    Without landings, only what an earlier run left undone is finished. With a
    ``feed``, the published rows that went and came are appended there (``change``
    is withdrawn or added); days that a stopped run had already rewritten add nothing.
    """
    if landings is not None:
        land(spark, layout, landings)
    ledger = storage.Ledger(spark, layout.ledger)
    days = pipelines.days_of(due_days(ledger.read(), "raw", "merged", "raw_at", "merged_at"))
    if days:
        rows = storage.read_days(spark, layout.slices, LANDED, days)
        storage.replace_partitions(spark, support(rows), layout.support, ["dt"], days)
        pipelines.merge_days(spark, rows, layout, days)

    known = _refolded(spark, layout, prior)
    redo = set(pipelines.ready_to_enrich(spark, layout)) | set(_filled_differently(spark, layout, pipelines.current_dimension(spark, layout, prior), known))
    # These days count as unfinished from before the new dimension is stored until they are written.
    ledger.start("enriched", sorted(redo))
    path = storage.write_snapshot(spark, known, layout.dimension)
    if redo:
        dim = spark.read.schema(schemas.DIMENSION).parquet(path)
        if feed:
            folder = new_run_dir(spark, "published-before")
            pipelines.read_enriched(spark, layout, redo).write.parquet(folder)
        pipelines.publish_enriched(spark, layout, pipelines.read_merged(spark, layout, redo), dim, sorted(redo))
        if feed:
            changes(spark.read.schema(schemas.MERGED).parquet(folder), pipelines.read_enriched(spark, layout, redo)).write.mode("append").parquet(feed)
    return sorted(redo)


def changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """The rows of only one of two publications, with their ``change``; equal rows are told apart by number."""
    counted = before.withColumn("n", F.lit(-1)).unionByName(now.withColumn("n", F.lit(1))).groupBy(*before.columns).agg(F.sum("n").alias("n"))
    times = F.explode(F.array_repeat(F.when(F.col("n") > 0, "added").otherwise("withdrawn"), F.abs("n").cast("int")))
    return counted.where("n <> 0").select(times.alias("change"), *before.columns)


def land(spark: SparkSession, layout: Layout, landings: DataFrame) -> None:
    """Store each slice's newest landing in place of the stored one, unless that is newer still."""
    folder = new_run_dir(spark, "landed-rows")  # read several times, so worked out once
    with_slice(landings).select(*LANDED.fieldNames()).write.parquet(folder)
    rows = spark.read.schema(LANDED).parquet(folder)
    newest = rows.groupBy("dt", "slice").agg(F.max("landed_at").alias("landed_at"))
    days = pipelines.days_of(newest)
    stored = storage.read_days(spark, layout.slices, LANDED, days).groupBy("dt", "slice").agg(F.max("landed_at").alias("current"))
    wanted = newest.join(stored, ["dt", "slice"], "left").where("current is null or landed_at >= current").drop("current")
    folder = new_run_dir(spark, "landings")  # decided before the stored landings change
    wanted.write.parquet(folder)
    wanted = spark.read.schema(wanted.schema).parquet(folder)
    days = pipelines.days_of(wanted)
    if not days:
        return
    ledger = storage.Ledger(spark, layout.ledger)
    ledger.start("raw", days)
    taken = rows.join(wanted, ["dt", "slice", "landed_at"]).select(*LANDED.fieldNames())
    taken.hint("rebalance", "dt", "slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "slice").parquet(layout.slices)
    counts = storage.read_days(spark, layout.slices, LANDED, days).groupBy("dt").count()
    ledger.done("raw", dict(tuple(r) for r in counts.collect()))


def support(rows: DataFrame) -> DataFrame:
    """How many landed rows say what about a movie's attributes, by day."""
    return rows.groupBy("dt", "movieCd", *schemas.ATTRIBUTES).agg(F.count("*").alias("landed_rows"))


def _refolded(spark: SparkSession, layout: Layout, prior: DataFrame | None) -> DataFrame:
    """The dimension that ``prior`` and all rows landed now give, written once."""
    supported = storage.read_dataset(spark, layout.support, SUPPORT)
    known = dim_ops.upsert_dimension(prior, supported, tasks=pipelines.tasks_to_fold(prior, supported))
    folder = new_run_dir(spark, "dimension")
    known.write.parquet(folder)
    return spark.read.schema(schemas.DIMENSION).parquet(folder)


def _filled_differently(spark: SparkSession, layout: Layout, before: DataFrame | None, now: DataFrame) -> list[str]:
    """Enriched days with a gap that the dimension of ``now`` fills otherwise than the one of ``before``."""
    if before is None:
        before = dim_ops.empty_dimension(spark)
    changed = before.exceptAll(now).union(now.exceptAll(before)).select("movieCd").distinct()
    enriched = storage.Ledger(spark, layout.ledger).read().where("dataset = 'enriched'").select("dt").distinct()
    gaps = pipelines.read_merged(spark, layout).where(reduce(or_, (F.col(a).isNull() for a in schemas.ATTRIBUTES)))
    gaps = gaps.join(enriched, "dt", "left_semi").join(changed, "movieCd", "left_semi")
    both = dim_ops.enrich_as_of(dim_ops.enrich_as_of(gaps, before, filled_prefix="old_"), now, filled_prefix="new_")
    return pipelines.days_of(both.where(reduce(or_, (~F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}")) for a in schemas.ATTRIBUTES))))
