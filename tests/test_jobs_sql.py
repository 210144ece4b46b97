import pytest

from dailyfacts.plans import jobs
from dailyfacts.plans import reference_sql as sql
from sql_compare import same_rows

CASES = [
    (jobs.merge_boxoffice_days, sql.MERGED_RANKING),
    (jobs.update_movie_meta, sql.MOVIE_DIMENSION),
    (jobs.meta_as_of, sql.DIMENSION_AS_OF_JUNE_END),
    (jobs.rebuild_movie_meta, sql.REBUILT_DIMENSION),
    (jobs.enrich_with_latest_meta, sql.ENRICHED_WITH_LATEST),
    (jobs.fill_coverage_by_day, sql.FILL_COVERAGE),
    (jobs.attribute_conflicts, sql.ATTRIBUTE_CONFLICTS),
    (jobs.slice_rankings_from_merged, sql.SLICE_RANKINGS),
    (jobs.daily_top_ten, sql.DAILY_TOP_TEN),
    (jobs.rerank_methods, sql.RANK_METHODS),
    (jobs.movie_run_summary, sql.MOVIE_RUNS),
    (jobs.rank_change_daily, sql.RANK_CHANGES),
    (jobs.dedupe_audit_by_day, sql.DEDUPE_AUDIT),
    (jobs.market_share_by_month, sql.MARKET_SHARE),
    (jobs.landing_delays, sql.LANDING_DELAYS),
    (jobs.ready_days, sql.READY_DAYS),
    (jobs.stale_days, sql.STALE_DAYS),
    (jobs.ready_rows, sql.READY_ROWS),
    (jobs.ingest_boxoffice_days, sql.RAW_ROWS),
    (jobs.fetch_attempt_summary, sql.FETCH_ATTEMPT_SUMMARY),
    (jobs.refetch_list, sql.REFETCH_LIST),
    (jobs.time_keys, sql.TIME_KEYS),
    (jobs.local_hour_keys, sql.LOCAL_HOUR_KEYS),
    (jobs.interval_bounds, sql.INTERVAL_BOUNDS),
    (jobs.neighbour_keys, sql.NEIGHBOUR_KEYS),
    (jobs.land_hourly_partitions, sql.LANDED_HOURS),
    (jobs.hourly_csv_to_parquet, sql.HOURLY_ROWS),
    (jobs.current_hourly_records, sql.CURRENT_RECORDS),
    (jobs.hourly_load_and_aggregate, sql.HOURLY_TOTALS),
    (jobs.hourly_line_rejects, sql.HOURLY_LINE_REJECTS),
    (jobs.read_days_range, sql.SLICES_OF_MARCH),
    (jobs.read_mixed_layout_day, sql.ALL_SLICES),
    (jobs.publish_enriched_days, sql.ENRICHED_DAYS),
    (jobs.correct_relanded_days, sql.CORRECTED_DAYS),
    (jobs.backfill_full_span, sql.FULL_BACKFILL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_root, job, query):
    ok, got, want = same_rows(job(spark, tables_root), tables_root, query)
    assert ok, f"{got} rows against {want} expected"


def test_approx_ranks_within_bound(spark, tables_root):
    exact = {tuple(r[:5]): r["rank_average"] for r in jobs.rerank_methods(spark, tables_root).collect()}
    approx = jobs.approx_rerank_large_day(spark, tables_root).collect()
    per_day = {}
    for key in exact:
        if key[2] is not None:
            per_day[key[0]] = per_day.get(key[0], 0) + 1
    for r in approx:
        key = tuple(r[:5])
        if exact[key] is None:
            assert r.approx_rank is None
        else:
            assert abs(r.approx_rank - exact[key]) <= max(1, -(-per_day[key[0]] * 5 // 1000))
