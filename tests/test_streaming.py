import pytest
from pyspark.errors import StreamingQueryException

from dailyfacts import schemas
from dailyfacts.operators.reconcile import merge_slices
from dailyfacts.plans import pipelines
from dailyfacts.plans.pipelines import Layout
from dailyfacts.streaming import incremental
from test_reconcile import RAW, raw_frame


def merged_rows(df):
    return sorted(tuple(r) for r in df.select(*schemas.MERGED_COLUMNS).collect())


def test_stream_merge_with_late_landing_and_restart(spark, scratch):
    source, layout, checkpoint = f"{scratch}/source", Layout(f"{scratch}/out"), f"{scratch}/checkpoint"
    first = raw_frame(spark, RAW[:9])
    late = raw_frame(spark, RAW[9:] + RAW[:2])  # a second landing of day one arrives with later days
    first.coalesce(1).write.mode("append").parquet(source)
    incremental.stream_merge(spark, source, layout, checkpoint)
    late.coalesce(1).write.mode("append").parquet(source)
    incremental.stream_merge(spark, source, layout, checkpoint)
    incremental.stream_merge(spark, source, layout, checkpoint)
    expected = merge_slices(raw_frame(spark, RAW))
    assert merged_rows(pipelines.read_merged(spark, layout)) == merged_rows(expected)


def test_stream_refresh_equals_batch(spark, scratch):
    source, layout, checkpoint = f"{scratch}/source", Layout(f"{scratch}/out"), f"{scratch}/checkpoint"
    days = sorted({r[0] for r in RAW})
    for day in reversed(days):
        raw_frame(spark, [r for r in RAW if r[0] == day]).coalesce(1).write.mode("append").parquet(source)
    incremental.stream_refresh(spark, source, layout, checkpoint, None)
    batch = Layout(f"{scratch}/batch")
    pipelines.merge_days(spark, raw_frame(spark, RAW), batch, days)
    pipelines.refresh_and_enrich(spark, batch, None, days)
    assert merged_rows(pipelines.read_enriched(spark, layout)) == merged_rows(pipelines.read_enriched(spark, batch))


def test_a_batch_lost_before_its_commit_is_run_again(spark, scratch):
    source, layout, checkpoint = f"{scratch}/source", Layout(f"{scratch}/out"), f"{scratch}/checkpoint"
    days = sorted({r[0] for r in RAW})

    def stop(batch):
        if batch == 1:
            raise InterruptedError("planned stop")

    for day in reversed(days):
        raw_frame(spark, [r for r in RAW if r[0] == day]).coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(StreamingQueryException, match="planned stop"):
        incremental.stream_refresh(spark, source, layout, checkpoint, None, after_batch=stop)
    at_stop = merged_rows(pipelines.read_enriched(spark, layout))
    seen = []
    incremental.stream_refresh(spark, source, layout, checkpoint, None, after_batch=lambda n: seen.append((n, merged_rows(pipelines.read_enriched(spark, layout)))))
    assert seen[0] == (1, at_stop) and [n for n, _ in seen] == list(range(1, len(days)))
    assert sorted(r.batch for r in spark.read.parquet(layout.batches).collect()) == sorted([*range(len(days)), 1])
    batch = Layout(f"{scratch}/batch")
    pipelines.merge_days(spark, raw_frame(spark, RAW), batch, days)
    pipelines.refresh_and_enrich(spark, batch, None, days)
    assert merged_rows(pipelines.read_enriched(spark, layout)) == merged_rows(pipelines.read_enriched(spark, batch))
    assert pipelines.ready_to_enrich(spark, layout) == []


def test_stream_ingest_ignores_an_older_attempt_arriving_late(spark, scratch):
    import datetime as dt
    import json

    from dailyfacts.schemas import RESPONSES
    from dailyfacts.sources import responses

    def body(movie):
        return json.dumps({"result": {"rows": [{"movieCd": movie, "audiCnt": "5"}]}})

    t0 = dt.datetime(2024, 1, 2, 10, 10)
    newer = [(2, "20240101", {}, 1, t0 + dt.timedelta(hours=1), 200, body("new"))]
    older = [(1, "20240101", {}, 1, t0, 200, body("old")), (3, "20240102", {}, 1, t0, 500, None)]
    source, layout, checkpoint = f"{scratch}/source", Layout(f"{scratch}/out"), f"{scratch}/checkpoint"
    spark.createDataFrame(newer, RESPONSES).coalesce(1).write.mode("append").parquet(source)
    incremental.stream_ingest(spark, source, layout, checkpoint)
    spark.createDataFrame(older, RESPONSES).coalesce(1).write.mode("append").parquet(source)
    incremental.stream_ingest(spark, source, layout, checkpoint)
    from dailyfacts.sources import storage

    raw = storage.read_dataset(spark, layout.raw, schemas.RAW).collect()
    assert [(r.fetch_id, r.movieCd) for r in raw] == [(2, "new")]
    batch = responses.raw_rows(spark.createDataFrame(newer + older, RESPONSES)).collect()
    assert [(r.fetch_id, r.movieCd) for r in batch] == [(2, "new")]


def test_stream_dimension_replay_changes_nothing(spark, scratch):
    from dailyfacts.operators.dimension import build_dimension
    from dailyfacts.sources import storage

    merged = merge_slices(raw_frame(spark, RAW))
    source, layout, checkpoint = f"{scratch}/source", Layout(f"{scratch}/out"), f"{scratch}/checkpoint"
    for day in ["20240103", "20240101", "20240102", "20240101"]:
        merged.where(f"dt = '{day}'").coalesce(1).write.mode("append").parquet(source)
    incremental.stream_dimension(spark, source, layout, checkpoint, None)
    got = sorted(tuple(r) for r in storage.read_snapshot(spark, layout.dimension, schemas.DIMENSION).collect())
    assert got == sorted(tuple(r) for r in build_dimension(merged).collect())
