"""Batch pipelines: fetch log -> raw -> merged -> dimension -> enriched.

Each step reads what the previous one wrote, so a failed step is rerun on its
own without repeating earlier ones (raw is kept on disk, so responses are
parsed once per run), and lineage never grows across steps. Each step names
its days: it marks them started in the ledger, replaces them wholly, and
marks them done after the data, so a rerun of any days leaves exactly one
copy of each and a stopped run resumes from the ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts import schemas
from dailyfacts.operators import dimension as dim_ops
from dailyfacts.operators.ledger import due_days
from dailyfacts.operators.reconcile import rank_days, tasks_for, tasks_of, unite_slices
from dailyfacts.session import new_run_dir
from dailyfacts.sources import api, storage
from dailyfacts.sources import responses as resp

ENRICHED_PARTITIONS = ("dt", "multiMovieYn", "repNationCd")
#: A folder's name can't tell an empty text from null, so the enriched rows hold their attributes as data too.
ATTRIBUTES_FIELD = T.StructField("attributes", T.StructType([f for f in schemas.MERGED if f.name in schemas.ATTRIBUTES]))


@dataclass(frozen=True)
class Layout:
    """Where each dataset of one deployment lives, under a shared root."""

    root: str

    @property
    def attempts(self) -> str:
        return f"{self.root}/attempts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def slices(self) -> str:
        return f"{self.root}/slices"

    @property
    def support(self) -> str:
        return f"{self.root}/support"

    @property
    def merged(self) -> str:
        return f"{self.root}/merged"

    @property
    def dimension(self) -> str:
        return f"{self.root}/dimension"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"

    @property
    def second_dimension(self) -> str:
        return f"{self.root}/second_dimension"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"


def days_of(df: DataFrame, day_col: str = "dt") -> list[str]:
    """The distinct day keys of ``df``; only these keys reach the driver."""
    return sorted(r[0] for r in df.select(day_col).distinct().collect())


def rows_by_day(df: DataFrame, day_col: str = "dt") -> dict[str, int]:
    """How many rows each day of ``df`` has."""
    return {r[0]: r[1] for r in df.groupBy(day_col).count().collect()}


# -- ingest ----------------------------------------------------------------

ATTEMPT_COLUMNS = ["fetch_id", "dt", "params", "slice", "page", "requested_at", "status", "valid", "reason", "records"]


def ingest_days(
    spark: SparkSession,
    responses: DataFrame,
    layout: Layout,
    days: Iterable[str] | None = None,
    path: str = resp.RECORDS_PATH,
    schema: T.StructType | None = None,
) -> list[str]:
    """Validate every attempt of the fetch log and land the raw rows of the named days (all days if none).

    ``path`` says where an answer holds its records. With a ``schema`` its fields
    are read from each record, else those of the ranking. The parsed attempts are
    written once, so the quarantine of invalid attempts and the raw rows come
    from one parse of each response, and a lost executor repeats none of it.
    """
    ledger = storage.Ledger(spark, layout.ledger)
    if days is not None:
        days = sorted(set(days))
        responses = responses.where(F.col("dt").isin(days))
    else:
        days = days_of(responses)
    ledger.start("raw", days)
    fields = schema.fieldNames() if schema else resp.RECORD_FIELDS
    parsed = resp.validate_attempts(responses, path, fields).select(*ATTEMPT_COLUMNS)
    folder = new_run_dir(spark, "attempts")
    parsed.write.parquet(folder)
    attempts = spark.read.schema(parsed.schema).parquet(folder)
    storage.replace_partitions(spark, resp.quarantine(attempts), layout.quarantine, ["dt"], days)
    chosen = resp.chosen_attempts(attempts)
    raw = resp.typed_records(chosen, schema) if schema else resp.parse_records(chosen)
    ledger.done("raw", storage.replace_partitions(spark, raw, layout.raw, ["dt"], days))
    return days


def fetch_days(spark: SparkSession, plan: DataFrame, transport: api.Transport, layout: Layout, **options) -> DataFrame:
    """Fetch every planned request, store all attempts, and return the stored rows for :func:`ingest_days`."""
    folder = f"{layout.attempts}/{uuid.uuid4().hex}"
    fetched = api.fetch_slices(plan, transport, **options)
    fetched.write.parquet(folder)
    return spark.read.schema(fetched.schema).parquet(folder)


# -- merge -----------------------------------------------------------------

def merge_days(spark: SparkSession, raw: DataFrame, layout: Layout, days: Iterable[str]) -> list[str]:
    """Merge the named days of ``raw`` into one ranking each and replace them in the merged dataset.

    A day named but holding no raw rows is cleared. The raw rows are counted, then read once.
    """
    days = sorted(set(days))
    ledger = storage.Ledger(spark, layout.ledger)
    ledger.start("merged", days)
    raw = raw.where(F.col("dt").isin(days))
    united = unite_slices(raw, tasks=tasks_for(raw))
    folder = new_run_dir(spark, "united-slices")
    united.write.parquet(folder)
    united = spark.read.schema(united.schema).parquet(folder)
    merged = rank_days(united, sizes=rows_by_day(united))
    ledger.done("merged", storage.replace_partitions(spark, merged, layout.merged, ["dt"], days, in_order=True))
    return days


def read_merged(spark: SparkSession, layout: Layout, days: Iterable[str] | None = None) -> DataFrame:
    if days is None:
        return storage.read_dataset(spark, layout.merged, schemas.MERGED)
    return storage.read_days(spark, layout.merged, schemas.MERGED, days)


def read_enriched(spark: SparkSession, layout: Layout, days: Iterable[str] | None = None) -> DataFrame:
    schema = T.StructType([*schemas.MERGED, ATTRIBUTES_FIELD])
    rows = storage.read_dataset(spark, layout.enriched, schema) if days is None else storage.read_days(spark, layout.enriched, schema, days)
    exact = [F.col("attributes").getField(c).alias(c) if c in schemas.ATTRIBUTES else F.col(c) for c in schemas.MERGED_COLUMNS]
    return rows.select(*exact)


# -- dimension and enrichment ----------------------------------------------

def current_dimension(spark: SparkSession, layout: Layout, prior: DataFrame | None) -> DataFrame | None:
    """The newest stored dimension version, else the given prior one (``None`` counts as empty)."""
    if storage.latest_snapshot_path(spark, layout.dimension) is not None:
        return storage.read_snapshot(spark, layout.dimension, schemas.DIMENSION)
    return prior


def tasks_to_fold(prior: DataFrame | None, facts: DataFrame) -> int | None:
    """How many tasks to deal stored rows out to before folding them, if they are many."""
    needed = tasks_of(facts.count() + (prior.count() if prior is not None else 0))
    return needed if needed > facts.sparkSession.sparkContext.defaultParallelism else None


def update_dimension(spark: SparkSession, layout: Layout, merged: DataFrame, prior: DataFrame | None, stored: bool = False) -> DataFrame:
    """Fold merged rows into the current dimension and store the result as a new version.

    With ``stored`` rows, which are quick to count, no task has to sort more the more there are.
    """
    current = current_dimension(spark, layout, prior)
    folded = dim_ops.upsert_dimension(current, merged, tasks=tasks_to_fold(current, merged) if stored else None)
    path = storage.write_snapshot(spark, folded, layout.dimension)
    return spark.read.schema(schemas.DIMENSION).parquet(path)


def publish_enriched(spark: SparkSession, layout: Layout, merged: DataFrame, dim: DataFrame, days: Sequence[str]) -> list[str]:
    """Enrich the named merged days as of each day and replace them, partitioned by day and both attributes."""
    ledger = storage.Ledger(spark, layout.ledger)
    ledger.start("enriched", days)
    merged = merged.where(F.col("dt").isin(list(days)))
    enriched = dim_ops.enrich_as_of(merged, dim).withColumn("attributes", F.struct(*schemas.ATTRIBUTES))
    sizes = rows_by_day(merged)
    tasks = tasks_of(sum(sizes.values()))
    dealt = tasks > spark.sparkContext.defaultParallelism
    if dealt:
        enriched = _dealt_by_folder(enriched, sizes, tasks)
    ledger.done("enriched", storage.replace_partitions(spark, enriched, layout.enriched, ENRICHED_PARTITIONS, days, in_order=dealt))
    return list(days)


def _dealt_by_folder(enriched: DataFrame, sizes: dict[str, int], tasks: int) -> DataFrame:
    """Deal rows out by the folder they are written to, those of a day of many tasks' size by movie too."""
    parts = [F.when(F.col("dt") == d, F.pmod(F.xxhash64("movieCd"), F.lit(tasks_of(n)))) for d, n in sizes.items() if tasks_of(n) > 1]
    return enriched.repartition(tasks, *ENRICHED_PARTITIONS, *([F.coalesce(*parts)] if parts else []))


def days_reached(spark: SparkSession, layout: Layout, dim: DataFrame, days: Sequence[str]) -> list[str]:
    """Enriched days after the first of ``days`` with a gap that a value first known on one of ``days`` can fill.

    This asks only what the stored dimension says now, so a run that stopped
    after storing it and is started again finds the same days.
    """
    ledger = storage.Ledger(spark, layout.ledger).read()
    enriched = ledger.where((F.col("dataset") == "enriched") & (F.col("dt") > min(days))).select("dt").distinct()
    merged = storage.read_day_range(spark, layout.merged, schemas.MERGED, min(days), "99999999")
    learned = dim.select("movieCd", *(F.col(f"{a}_since").isin(list(days)).alias(f"_{a}") for a in schemas.ATTRIBUTES))
    gaps = reduce(or_, (F.col(a).isNull() & F.col(f"_{a}") for a in schemas.ATTRIBUTES))
    return days_of(merged.join(enriched, "dt", "left_semi").join(learned, "movieCd").where(gaps))


def ready_to_enrich(spark: SparkSession, layout: Layout) -> list[str]:
    """Days whose merged output is complete and whose enriched output is missing or older."""
    ledger = storage.Ledger(spark, layout.ledger).read()
    return days_of(due_days(ledger, "merged", "enriched", "merged_at", "enriched_at"))


def refresh_and_enrich(
    spark: SparkSession,
    layout: Layout,
    prior: DataFrame | None,
    days: Iterable[str] | None = None,
) -> list[str]:
    """Follow-on job: update the dimension from merged days, then enrich and publish those days.

    Without named days it takes the days the ledger shows merged and not yet
    enriched. Later days that are enriched already and can learn from the named
    ones are done again, so the order of days doesn't matter. The dimension is stored as a new version before any day is
    enriched; enrichment fills each day only from values known by that day.
    """
    days = ready_to_enrich(spark, layout) if days is None else sorted(set(days))
    if not days:
        return []
    dim = update_dimension(spark, layout, read_merged(spark, layout, days), prior, stored=True)
    redo = sorted(set(days) | set(days_reached(spark, layout, dim, days)))
    return publish_enriched(spark, layout, read_merged(spark, layout, redo), dim, redo)


# -- whole runs ------------------------------------------------------------

def backfill(spark: SparkSession, responses: DataFrame, prior: DataFrame | None, layout: Layout) -> DataFrame:
    """Fetch log to published enriched days in one run over every day of the log."""
    days = ingest_days(spark, responses, layout)
    raw = storage.read_days(spark, layout.raw, schemas.RAW, days)
    merge_days(spark, raw, layout, days)
    refresh_and_enrich(spark, layout, prior, days)
    return read_enriched(spark, layout)


def merge_and_enrich(
    spark: SparkSession,
    slices: DataFrame,
    prior: DataFrame | None,
    layout: Layout,
    days: Sequence[str],
    chunk_days: int = 0,
) -> DataFrame:
    """Merge, fold and enrich the named days, resuming from the ledger.

    Days already merged (and enriched) according to the ledger are skipped, so
    a stopped run started again with the same arguments finishes what was
    left; a half-written day has no completion record and is rebuilt. With
    ``chunk_days`` the days are taken in chunks of that many, in order.
    """
    days = sorted(set(days))
    ledger = storage.Ledger(spark, layout.ledger)
    chunks = [days[i:i + chunk_days] for i in range(0, len(days), chunk_days)] if chunk_days else [days]
    for chunk in chunks:
        merged_done = set(days_of(ledger.complete_days("merged")))
        to_merge = [d for d in chunk if d not in merged_done]
        if to_merge:
            merge_days(spark, slices, layout, to_merge)
        enriched_done = set(days_of(ledger.complete_days("enriched")))
        to_enrich = [d for d in chunk if d not in enriched_done or d in to_merge]
        if to_enrich:
            refresh_and_enrich(spark, layout, prior, to_enrich)
    return read_enriched(spark, layout)


BEFORE_ALL_DAYS = "00000000"


def dimension_history(prior: DataFrame | None, merged: DataFrame) -> DataFrame:
    """The dimension version after each day, as a change history keyed by ``version_day``.

    Folding days in order changes a movie's row only on the day it is first
    seen and on the day each attribute first gets a dated value; the row of
    each such day is the dimension as it stood after that day. The version
    after any day ``D`` is, per movie, its latest history row with
    ``version_day <= D`` (see :func:`dimension_version`). The prior dimension
    is the first version, under ``BEFORE_ALL_DAYS``, so the history is complete.
    """
    final = dim_ops.upsert_dimension(prior, merged)
    change_days = (
        merged.groupBy("movieCd")
        .agg(F.min("dt").alias("_first"), *[F.min(F.when(F.col(a).isNotNull(), F.col("dt"))).alias(f"_{a}") for a in schemas.ATTRIBUTES])
        .select("movieCd", F.explode(F.array_distinct(F.array_compact(F.array("_first", *[f"_{a}" for a in schemas.ATTRIBUTES])))).alias("version_day"))
    )
    prior = prior if prior is not None else dim_ops.empty_dimension(merged.sparkSession)
    prior_side = prior.select(
        F.col("movieCd").alias("_pm"), *[F.col(c).alias(f"_p_{c}") for c in schemas.DIMENSION.fieldNames()[1:]]
    )
    rows = change_days.join(final, "movieCd").join(prior_side, F.col("movieCd") == F.col("_pm"), "left")
    cols = [F.col("version_day"), F.col("movieCd")]
    for a in schemas.ATTRIBUTES:
        known = F.col(f"{a}_since") <= F.col("version_day")
        cols += [
            F.when(known, F.col(a)).otherwise(F.col(f"_p_{a}")).alias(a),
            F.when(known, F.col(f"{a}_since")).otherwise(F.col(f"_p_{a}_since")).alias(f"{a}_since"),
        ]
    first = prior.select(F.lit(BEFORE_ALL_DAYS).alias("version_day"), *schemas.DIMENSION.fieldNames())
    return first.unionByName(rows.select(*cols))


def dimension_version(history: DataFrame, day: str) -> DataFrame:
    """The dimension as it stood after folding in every day up to ``day``, from a change history."""
    upto = history.where(F.col("version_day") <= F.lit(day))
    latest = upto.groupBy("movieCd").agg(F.max_by(F.struct(*schemas.DIMENSION.fieldNames()[1:]), F.col("version_day")).alias("_r"))
    return latest.select("movieCd", "_r.*")


def enrich_day_by_day(spark: SparkSession, merged: DataFrame, prior: DataFrame | None, layout: Layout) -> DataFrame:
    """Fold the days in order into the dimension, keeping its version after every day, and fill each day from its version.

    The versions are stored as one change history partitioned by the day of
    the change (written in one job rather than one job per day), and each day
    is filled with what its version knows, which equals
    :func:`refresh_and_enrich` over all days.
    """
    history = dimension_history(prior, merged)
    days = days_of(merged)
    storage.replace_partitions(spark, history, f"{layout.root}/dimension_history", ["version_day"], [BEFORE_ALL_DAYS, *days], day_col="version_day")
    publish_enriched(spark, layout, merged, dim_ops.upsert_dimension(prior, merged), days)
    return read_enriched(spark, layout)


def is_late(grace_days: int = 2):
    """True for rows landed more than ``grace_days`` after 10:10 UTC on the day after their day."""
    due = (F.unix_date(F.to_date("dt", "yyyyMMdd")).cast("long") + 1) * 86_400_000_000 + (10 * 3600 + 10 * 60) * 1_000_000
    return F.unix_micros("landed_at") > due + grace_days * 86_400_000_000


def backfill_with_late_days(spark: SparkSession, slices: DataFrame, prior: DataFrame | None, layout: Layout) -> DataFrame:
    """Process on-time landings, then add the late ones, redoing exactly the days they affect.

    Pass two merges again only the days that have late rows; the dimension
    takes the re-merged days; those days are enriched again, and so is every
    later day holding a gap for a movie whose dimension row changed, since a
    value learned on an earlier day can fill it. No other day is rewritten.
    """
    late = is_late()
    on_time = slices.where(~late)
    days_one = days_of(on_time)
    merge_days(spark, on_time, layout, days_one)
    refresh_and_enrich(spark, layout, prior, days_one)

    affected = days_of(slices.where(late))
    if affected:
        merge_days(spark, slices, layout, affected)
        refresh_and_enrich(spark, layout, prior, affected)
    return read_enriched(spark, layout)


def create_or_append_dimension(spark: SparkSession, enriched: DataFrame, base: str, days: Sequence[str] | None = None) -> DataFrame:
    """Second dimension job: create it from enriched days when none is committed, else fold the days in.

    Appending is a keyed upsert, so a repeated day adds nothing; the new
    version is committed with its ``_SUCCESS`` marker only after a complete write.
    """
    facts = enriched if days is None else enriched.where(F.col("dt").isin(list(days)))
    committed = storage.latest_snapshot_path(spark, base)
    if committed is None:
        folded = dim_ops.build_dimension(facts)
    else:
        folded = dim_ops.upsert_dimension(spark.read.schema(schemas.DIMENSION).parquet(committed), facts)
    path = storage.write_snapshot(spark, folded, base)
    return spark.read.schema(schemas.DIMENSION).parquet(path)
