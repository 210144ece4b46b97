"""Runnable jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables (one
``<name>.parquet`` per table) and returns a DataFrame. Jobs that publish
datasets write them under a new folder of the shared work root (see
:mod:`dailyfacts.session`) and return the published rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts import schemas, session, tables
from dailyfacts.functions import timekeys
from dailyfacts.operators import dimension as dim_ops
from dailyfacts.operators import ledger as ledger_ops
from dailyfacts.operators import reports
from dailyfacts.operators.reconcile import merge_slices, tasks_for
from dailyfacts.plans import corrections, hourly_totals, pipelines
from dailyfacts.plans.pipelines import Layout
from dailyfacts.sources import hourly, responses, storage

def _slices(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "boxoffice_slices")


def _meta(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "movie_meta")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "boxoffice_responses")


def _layout(spark: SparkSession, job: str) -> Layout:
    return Layout(session.new_run_dir(spark, job))


def _all_days(df: DataFrame) -> list[str]:
    return sorted(r[0] for r in df.select("dt").distinct().collect())


def _staged_merged(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """Merge every day of the landed slices into ``layout`` once and read the merged rows back."""
    slices = _slices(spark, root)
    pipelines.merge_days(spark, slices, layout, _all_days(slices))
    return pipelines.read_merged(spark, layout)


# -- the daily pipeline ----------------------------------------------------

def ingest_boxoffice_days(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw slice rows of every day of the fetch log: the records of each request's latest valid response."""
    layout = _layout(spark, "ingest")
    days = pipelines.ingest_days(spark, _responses(spark, root), layout)
    return storage.read_days(spark, layout.raw, schemas.RAW, days).select(*[f.name for f in schemas.RAW.fields])


def merge_boxoffice_days(spark: SparkSession, root: str) -> DataFrame:
    """Merge every landed day into one ranking, publish it by day, and return the merged rows."""
    layout = _layout(spark, "merge")
    return _staged_merged(spark, root, layout).select(*schemas.MERGED_COLUMNS)


def rerun_days_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Merge all days, then all days again, then the first and last day again; one copy of each day remains."""
    layout = _layout(spark, "rerun")
    slices = _slices(spark, root)
    days = _all_days(slices)
    pipelines.merge_days(spark, slices, layout, days)
    pipelines.merge_days(spark, slices, layout, list(reversed(days)))
    pipelines.merge_days(spark, slices, layout, [days[0], days[-1]])
    return pipelines.read_merged(spark, layout).select(*schemas.MERGED_COLUMNS)


def update_movie_meta(spark: SparkSession, root: str) -> DataFrame:
    """Fold every merged day into the stored movie dimension and return the new version."""
    layout = _layout(spark, "meta")
    merged = merge_slices(_slices(spark, root))
    return pipelines.update_dimension(spark, layout, merged, _meta(spark, root))


def refresh_and_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Merge all days, then let the follow-on job take the days the ledger shows ready: update the dimension, enrich, publish."""
    layout = _layout(spark, "refresh")
    _staged_merged(spark, root, layout)
    pipelines.refresh_and_enrich(spark, layout, _meta(spark, root))
    return pipelines.read_enriched(spark, layout)


def publish_enriched_days(spark: SparkSession, root: str) -> DataFrame:
    """Fill each merged day from the dimension as it stood that day; publish by day and both attributes."""
    layout = _layout(spark, "publish")
    merged = _staged_merged(spark, root, layout)
    pipelines.refresh_and_enrich(spark, layout, _meta(spark, root), _all_days(merged))
    return pipelines.read_enriched(spark, layout)


def backfill_full_span(spark: SparkSession, root: str) -> DataFrame:
    """Fetch log to published enriched days in one backfill: ingest, merge, dimension, enrich."""
    layout = _layout(spark, "backfill")
    return pipelines.backfill(spark, _responses(spark, root), _meta(spark, root), layout)


def enrich_day_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Walk the merged days in order, storing the dimension after each day and then filling that day."""
    layout = _layout(spark, "walk")
    merged = _staged_merged(spark, root, layout)
    return pipelines.enrich_day_by_day(spark, merged, _meta(spark, root), layout)


def backfill_late_days(spark: SparkSession, root: str) -> DataFrame:
    """Process the on-time landings, then the late ones, redoing only the days and enrichments they affect."""
    layout = _layout(spark, "late")
    return pipelines.backfill_with_late_days(spark, _slices(spark, root), _meta(spark, root), layout)


def correct_relanded_days(spark: SparkSession, root: str) -> DataFrame:
    """Publish every slice's first landing, then the later ones, which replace it in every dataset."""
    layout = _layout(spark, "correct")
    _first_and_later_landings(spark, root, layout, None)
    return pipelines.read_enriched(spark, layout)


def publish_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The published rows that went and came when later landings replaced every slice's first one."""
    layout = _layout(spark, "feed")
    feed = f"{layout.root}/changes"
    _first_and_later_landings(spark, root, layout, feed)
    return storage.read_dataset(spark, feed, T.StructType([T.StructField("change", T.StringType()), *schemas.MERGED]))


def _first_and_later_landings(spark: SparkSession, root: str, layout: Layout, feed: str | None) -> None:
    slices = corrections.with_slice(_slices(spark, root))
    first = slices.groupBy("dt", "slice").agg(F.min("landed_at").alias("landed_at"))
    for kind, changes in (("left_semi", None), ("left_anti", feed)):
        corrections.apply_landings(spark, layout, slices.join(first, ["dt", "slice", "landed_at"], kind), _meta(spark, root), changes)


def create_or_append_meta(spark: SparkSession, root: str) -> DataFrame:
    """Build the second dimension from enriched days: create it from the first half, then append the rest."""
    layout = _layout(spark, "meta2")
    merged = _staged_merged(spark, root, layout)
    days = _all_days(merged)
    pipelines.refresh_and_enrich(spark, layout, _meta(spark, root), days)
    enriched = pipelines.read_enriched(spark, layout)
    half = days[: len(days) // 2]
    pipelines.create_or_append_dimension(spark, enriched, layout.second_dimension, half)
    return pipelines.create_or_append_dimension(spark, enriched, layout.second_dimension, days[len(half):])


# -- storage ----------------------------------------------------------------

def read_mixed_layout_day(spark: SparkSession, root: str) -> DataFrame:
    """Land the slices in their per-slice layout (loose files beside keyed folders) and read them back."""
    base = session.new_run_dir(spark, "landing")
    storage.write_slice_landing(_slices(spark, root), base)
    return storage.read_mixed_layout(spark, base, schemas.SLICES, ["dt", "multiMovieYn", "repNationCd"])


def read_days_range(spark: SparkSession, root: str, first: str = "20240301", last: str = "20240331") -> DataFrame:
    """Publish the slices by day, then scan only the days from ``first`` to ``last``."""
    base = session.new_run_dir(spark, "days")
    storage.write_partitioned(_slices(spark, root), base, ["dt"])
    out = storage.read_day_range(spark, base, schemas.SLICES, first, last)
    return out.select(*[f.name for f in schemas.SLICES.fields])


def land_hourly_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Land the fetch log under local (Asia/Seoul) year/month/day/hour partitions and read it back."""
    base = session.new_run_dir(spark, "hourly")
    keys = timekeys.local_hour_keys(F.col("requested_at"))
    rows = _responses(spark, root).withColumns({k: keys[k] for k in ("year", "month", "day", "hour", "hour_key")})
    hourly.write_hourly(spark, rows, base)
    back = spark.read.schema(rows.schema).parquet(base)
    return back.select("fetch_id", "dt", "requested_at", "year", "month", "day", "hour", "hour_key")


def hourly_csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Parse the landed hourly CSV lines, quarantine rejects, write by local hour and read back."""
    base = session.new_run_dir(spark, "csv")
    hourly.parsed_lines(tables.load(spark, root, "hourly_csv_lines")).write.parquet(f"{base}/parsed")
    parsed = spark.read.schema(hourly_totals.LINES).parquet(f"{base}/parsed")
    rows = hourly.with_hour_partitions(parsed.where("reason is null").drop("reason"))
    hourly.write_hourly(spark, rows, f"{base}/rows")
    rejected = parsed.where(F.col("reason") != hourly.FILE_HEADER)
    rejected.select("file_path", "line_no", "reason").write.parquet(f"{base}/quarantine")
    back = spark.read.schema(schemas.HOURLY_ROWS).parquet(f"{base}/rows")
    return back.select(*[f.name for f in schemas.HOURLY_ROWS.fields])


def hourly_load_and_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed hourly CSV files as Parquet and total the lines, ids and values of each local hour."""
    base = session.new_run_dir(spark, "hourly-totals")
    hourly_totals.load_files(spark, tables.load(spark, root, "hourly_csv_lines"), base)
    return hourly_totals.totals(spark, base)


def current_hourly_records(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed hourly CSV files and return each id's latest line."""
    base = session.new_run_dir(spark, "hourly-records")
    hourly_totals.load_files(spark, tables.load(spark, root, "hourly_csv_lines"), base)
    return hourly_totals.current_records(spark, base)


def hourly_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed hourly CSV line that is not a usable data row, with the reason."""
    return hourly.rejected_lines(tables.load(spark, root, "hourly_csv_lines"))


# -- reports ----------------------------------------------------------------

def daily_top_ten(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows ranked ten or better; ties at the cut included."""
    return reports.daily_top(merge_slices(_slices(spark, root)), 10)


def rerank_methods(spark: SparkSession, root: str) -> DataFrame:
    """Each merged day ranked with truncated average, minimum and dense ties."""
    return reports.rerank_methods(merge_slices(_slices(spark, root)))


def approx_rerank_large_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ranks of each merged day, with no sort of a whole day."""
    return reports.approx_rerank(merge_slices(_slices(spark, root)))


def movie_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: first and last ranked day, days ranked, best rank, peak audience."""
    return reports.movie_run_summary(merge_slices(_slices(spark, root)))


def rank_change_daily(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day movement of each movie's best rank in the merged ranking."""
    return reports.rank_change_daily(merge_slices(_slices(spark, root)))


def dedupe_audit_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day: raw rows in, merged rows out, movies and movies left with several rows."""
    slices = _slices(spark, root)
    return reports.dedupe_audit_by_day(slices, merge_slices(slices))


def fill_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, merged rows still lacking each attribute before and after enrichment."""
    layout = _layout(spark, "coverage")
    merged = _staged_merged(spark, root, layout)
    dim = dim_ops.upsert_dimension(_meta(spark, root), merged)
    enriched = dim_ops.enrich_as_of(merged, dim, filled_prefix="e_")
    return reports.fill_coverage_by_day(enriched)


def attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Movies whose merged rows report an attribute value other than the dimension's."""
    layout = _layout(spark, "conflicts")
    merged = _staged_merged(spark, root, layout)
    dim = dim_ops.upsert_dimension(_meta(spark, root), merged)
    return reports.attribute_conflicts(merged, dim)


def slice_rankings_from_merged(spark: SparkSession, root: str) -> DataFrame:
    """The four filtered daily rankings rebuilt from the enriched days."""
    layout = _layout(spark, "slices")
    merged = _staged_merged(spark, root, layout)
    enriched = dim_ops.enrich_as_of(merged, dim_ops.upsert_dimension(_meta(spark, root), merged))
    return reports.slice_rankings(enriched)


def market_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of the audience of domestic and foreign films, and of diversity and other films."""
    merged = _staged_merged(spark, root, _layout(spark, "shares"))
    return reports.market_share(dim_ops.enrich_as_of(merged, dim_ops.upsert_dimension(_meta(spark, root), merged)))


def landing_delays(spark: SparkSession, root: str) -> DataFrame:
    """How late each landing of a day's slice arrived against the next day's 10:10 UTC run."""
    return reports.landing_delays(_slices(spark, root))


def enrich_with_latest_meta(spark: SparkSession, root: str) -> DataFrame:
    """Fill merged rows from the final dimension whatever day its values became known (a rerun of an old day)."""
    layout = _layout(spark, "latest")
    merged = _staged_merged(spark, root, layout)
    return dim_ops.enrich_from_dimension(merged, dim_ops.upsert_dimension(_meta(spark, root), merged)).select(*schemas.MERGED_COLUMNS)


def rebuild_movie_meta(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the dimension from all merged days with no prior one, stored as a new version."""
    layout = _layout(spark, "rebuild")
    built = dim_ops.build_dimension(merge_slices(_slices(spark, root)))
    path = storage.write_snapshot(spark, built, layout.dimension)
    return spark.read.schema(schemas.DIMENSION).parquet(path)


def meta_as_of(spark: SparkSession, root: str, as_of: str = "20240630") -> DataFrame:
    """The dimension as it stood after folding in the merged days up to ``as_of``."""
    return dim_ops.dimension_as_of(_meta(spark, root), merge_slices(_slices(spark, root)), as_of)


# -- ledger and fetch log ---------------------------------------------------

def ready_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose merged output is complete but whose enriched output is missing or older."""
    return ledger_ops.ready_days(tables.load(spark, root, "day_ledger"))


def stale_days(spark: SparkSession, root: str) -> DataFrame:
    """Days landed after their last merge, or landed and never merged."""
    return ledger_ops.stale_days(tables.load(spark, root, "day_ledger"))


def ready_rows(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows of the days the ledger shows merged and not yet enriched."""
    return ledger_ops.ready_rows(merge_slices(_slices(spark, root)), tables.load(spark, root, "day_ledger"))


def fetch_attempt_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day and slice: requests, attempts, invalid attempts, unanswered requests and records delivered."""
    return responses.attempt_summary(_responses(spark, root))


def refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Requests that never got a valid response, with their attempt history."""
    return responses.refetch_list(_responses(spark, root))


def _with_keys(df: DataFrame, keys: dict) -> DataFrame:
    return df.select("fetch_id", *[v.alias(k) for k, v in keys.items()])


def time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Run-style day and timestamp keys of each fetch attempt's time."""
    return _with_keys(_responses(spark, root), timekeys.time_keys(F.col("requested_at")))


def local_hour_keys(spark: SparkSession, root: str) -> DataFrame:
    """Asia/Seoul local time, hour key and padded parts of each fetch attempt."""
    return _with_keys(_responses(spark, root), timekeys.local_hour_keys(F.col("requested_at")))


def interval_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Hourly and 10:10 UTC daily run periods of each fetch attempt, with the logical day."""
    return _with_keys(_responses(spark, root), timekeys.interval_bounds(F.col("requested_at")))


def neighbour_keys(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next period and calendar-day keys of each fetch attempt."""
    return _with_keys(_responses(spark, root), timekeys.neighbour_keys(F.col("requested_at")))


def weekly_ranking_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Weekly ranking for readers, with each movie's current title from the fetch log."""
    attempts = responses.validate_attempts(tables.load(spark, root, "boxoffice_responses"), fields=("movieCd", "movieNm"))
    named = responses.chosen_attempts(attempts).select("dt", "fetch_id", F.explode("records").alias("r"))
    slices = _slices(spark, root)
    return reports.weekly_ranking(merge_slices(slices, tasks=tasks_for(slices)), named.select("dt", "fetch_id", "r.movieCd", "r.movieNm"))
