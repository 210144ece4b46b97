"""Incremental forms of the batch jobs with Structured Streaming.

Each stream reads files as they land (``readStream`` over a folder), resumes
from its checkpoint after a stop, and drains what is available with
``trigger(availableNow=True)``. Batches go through ``foreachBatch`` into the
same batch steps as :mod:`dailyfacts.plans.pipelines`, so a stream and a
backfill give the same tables:

* every batch's rows are first kept in a log partitioned by day and batch id,
  written with dynamic overwrite, so a batch replayed after a failure
  rewrites its own partition instead of adding a copy;
* the days a batch touches are then recomputed from all their rows so far
  and replaced wholly, which makes late and repeated landings safe.

The hourly CSV stream needs no log: each file is parsed on its own and replaces
what was loaded of it before.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts import schemas
from dailyfacts.plans import hourly_totals, pipelines
from dailyfacts.plans.pipelines import ATTEMPT_COLUMNS, Layout
from dailyfacts.sources import hourly
from dailyfacts.sources import responses as resp
from dailyfacts.sources import storage


def _drain(stream: DataFrame, batch_fn, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _touched_days(batch: DataFrame) -> list[str]:
    return sorted(r[0] for r in batch.select("dt").distinct().collect())


def _log_batch(spark: SparkSession, batch: DataFrame, base: str, batch_id: int) -> None:
    """Keep a batch's rows under ``dt=D/batch=N``; a replayed batch overwrites its own partitions."""
    rows = batch.withColumn("batch", F.lit(batch_id).cast("long"))
    (
        rows.hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt", "batch")
        .parquet(base)
    )


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])


def stream_ingest(spark: SparkSession, source: str, layout: Layout, checkpoint: str, files_per_batch: int = 1) -> None:
    """Land the fetch log as it arrives: validate each attempt, quarantine invalid ones, replace touched days' raw rows.

    Per request only the valid attempt with the latest ``requested_at``
    counts, so an attempt that arrives after a later one changes nothing.
    """
    stream = spark.readStream.schema(schemas.RESPONSES).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def batch(df: DataFrame, batch_id: int) -> None:
        validated = resp.validate_attempts(df).select(*ATTEMPT_COLUMNS)
        days = _touched_days(validated)
        if not days:
            return
        _log_batch(spark, validated, layout.attempts, batch_id)
        _log_batch(spark, resp.quarantine(validated), layout.quarantine, batch_id)
        attempts = storage.read_days(spark, layout.attempts, _with_batch(validated.schema), days)
        raw = resp.parse_records(resp.chosen_attempts(attempts))
        ledger = storage.Ledger(spark, layout.ledger)
        ledger.start("raw", days)
        ledger.done("raw", storage.replace_partitions(spark, raw, layout.raw, ["dt"], days))

    _drain(stream, batch, checkpoint)


def stream_merge(spark: SparkSession, source: str, layout: Layout, checkpoint: str, files_per_batch: int = 1) -> None:
    """Merge days as slice landings arrive; a day touched by a landing is merged again from all its rows."""
    stream = spark.readStream.schema(schemas.SLICES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    landed = layout.landed

    def batch(df: DataFrame, batch_id: int) -> None:
        days = _touched_days(df)
        if not days:
            return
        _log_batch(spark, df, landed, batch_id)
        rows = storage.read_days(spark, landed, _with_batch(schemas.SLICES), days)
        pipelines.merge_days(spark, rows, layout, days)

    _drain(stream, batch, checkpoint)


def stream_dimension(
    spark: SparkSession,
    source: str,
    layout: Layout,
    checkpoint: str,
    prior: DataFrame | None,
    files_per_batch: int = 1,
) -> None:
    """Keep the dimension current as merged days arrive: each batch is folded in and published as a new version.

    Folding takes minimums, so batches in any order, repeated or replayed,
    give the same final dimension.
    """
    stream = spark.readStream.schema(schemas.MERGED).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def batch(df: DataFrame, batch_id: int) -> None:
        pipelines.update_dimension(spark, layout, df, prior, stored=True)

    _drain(stream, batch, checkpoint)


def stream_refresh(
    spark: SparkSession,
    source: str,
    layout: Layout,
    checkpoint: str,
    prior: DataFrame | None,
    files_per_batch: int = 1,
    after_batch: Callable[[int], None] | None = None,
) -> None:
    """The follow-on job as a stream: as slices land, re-merge their days, fold them in, and re-publish.

    A landing for day ``D`` can give the dimension a value first known on
    ``D``, which can fill gaps on later days, so the touched days are enriched
    again together with every later day holding a gap for a movie whose
    dimension row changed; earlier days cannot change.

    After its last write each batch is recorded in ``layout.batches`` and
    passed to ``after_batch``; only then does the checkpoint count it as done.
    A batch that is stopped before that is run again, and has two records.
    """
    stream = spark.readStream.schema(schemas.SLICES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    landed = layout.landed

    def batch(df: DataFrame, batch_id: int) -> None:
        days = _touched_days(df)
        if not days:
            return
        _log_batch(spark, df, landed, batch_id)
        rows = storage.read_days(spark, landed, _with_batch(schemas.SLICES), days)
        pipelines.merge_days(spark, rows, layout, days)
        pipelines.refresh_and_enrich(spark, layout, prior, days)
        written = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.current_timestamp().alias("written_at"))
        written.write.mode("append").parquet(layout.batches)
        if after_batch:
            after_batch(batch_id)

    _drain(stream, batch, checkpoint)


def stream_hourly_csv(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    pattern: str = "*/*/*/*/*.csv",
) -> None:
    """Load hourly CSV files under ``root`` as they land, as :func:`hourly_totals.load_files` does.

    The stream itself carries only the files' names. Each batch then reads its
    files by blocks, so a file may be of any size. The checkpoint remembers the
    files already read, and a batch that is run again replaces what it wrote.
    """
    names = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(f"{root.rstrip('/')}/{pattern}")
        .select("path")
    )

    def batch(df: DataFrame, _: int) -> None:
        paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", r.path) for r in df.collect()]  # readers take such signs for patterns
        if paths:
            hourly_totals.load_files(spark, hourly.read_csv_lines(spark, root, paths), out)

    _drain(names, batch, checkpoint)
