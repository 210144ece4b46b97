"""Runs in any order, stopped runs and half-written days end in the same tables as one clean run."""

import pytest
from pyspark.sql import functions as F

from dailyfacts import schemas
from dailyfacts.plans import pipelines
from dailyfacts.sources import storage

# Movie 1 has its attribute on the first day only; movie 2 never.
ROWS = [
    ("20240101", "1", 90, "Y", None, 1, 1),
    ("20240102", "1", 80, None, "K", 1, 1),
    ("20240103", "1", 70, None, None, 1, 1),
    ("20240103", "2", 60, None, None, 2, 2),
]
ENRICHED = [
    ("20240101", "1", 90, "Y", None, 1, 1),
    ("20240102", "1", 80, "Y", "K", 1, 1),
    ("20240103", "1", 70, "Y", "K", 1, 1),
    ("20240103", "2", 60, None, None, 2, 2),
]
DAYS = ["20240101", "20240102", "20240103"]


@pytest.fixture()
def layout(spark, scratch):
    layout = pipelines.Layout(scratch)
    merged = spark.createDataFrame(ROWS, schemas.MERGED)
    counts = storage.replace_partitions(spark, merged, layout.merged, ["dt"], DAYS)
    storage.Ledger(spark, layout.ledger).done("merged", counts)
    return layout


def enriched(spark, layout):
    return sorted((tuple(r) for r in pipelines.read_enriched(spark, layout).collect()), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("order", [DAYS, DAYS[::-1]])
def test_days_in_any_order(spark, layout, order):
    for day in order:
        pipelines.refresh_and_enrich(spark, layout, None, [day])
    assert enriched(spark, layout) == ENRICHED


def test_stop_between_storing_the_dimension_and_publishing(spark, layout):
    pipelines.refresh_and_enrich(spark, layout, None, ["20240103"])
    pipelines.update_dimension(spark, layout, pipelines.read_merged(spark, layout, ["20240101"]), None)  # and then it stops
    pipelines.refresh_and_enrich(spark, layout, None, ["20240101"])
    pipelines.refresh_and_enrich(spark, layout, None, ["20240102"])
    assert enriched(spark, layout) == ENRICHED


def test_half_written_days_are_not_complete(spark, layout):
    ledger = storage.Ledger(spark, layout.ledger)
    ledger.start("merged", ["20240102"])
    assert pipelines.ready_to_enrich(spark, layout) == ["20240101", "20240103"]
    pipelines.refresh_and_enrich(spark, layout, None)
    assert pipelines.ready_to_enrich(spark, layout) == []
    ledger.start("enriched", ["20240101"])
    assert pipelines.ready_to_enrich(spark, layout) == ["20240101"]


def test_moved_rows_are_replaced_in_a_session_with_dynamic_overwrite(spark, scratch):
    parts, base = ["dt", "multiMovieYn", "repNationCd"], f"{scratch}/days"
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for rows in (ROWS[:1], [("20240101", "1", 90, "N", "F", 1, 1)]):
            counts = storage.replace_partitions(spark, spark.createDataFrame(rows, schemas.MERGED), base, parts, DAYS[:1])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert counts == {"20240101": 1}
    assert storage.read_dataset(spark, base, schemas.MERGED).where(F.col("multiMovieYn") == "N").count() == 1


def test_the_ledger_keeps_only_the_latest_records(spark, scratch):
    ledger = storage.Ledger(spark, f"{scratch}/ledger", most=3)
    for n in range(8):
        ledger.start("merged", ["20240101"])
        if n < 7:
            ledger.done("merged", {"20240101": n, f"2024020{n}": 1})
    records = {r.dt: (r.status, r.n_rows) for r in ledger.read().collect()}
    assert records == {"20240101": ("started", 0)} | {f"2024020{n}": ("done", 1) for n in range(7)}
    assert len(storage.data_files(spark, storage.latest_snapshot_path(spark, f"{scratch}/ledger/latest"))) == 1
    assert len(storage.data_files(spark, f"{scratch}/ledger/since={ledger._version()}")) <= 3
