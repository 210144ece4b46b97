"""Slices fetched again replace what was published from their earlier landings, wherever it went."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailyfacts import schemas
from dailyfacts.plans import corrections, pipelines
from dailyfacts.sources import storage

EARLY, LATE, LATER = (dt.datetime(2024, 2, n) for n in (1, 2, 3))
META = [("9", "N", "20231201", None, None)]


def slices(spark, rows):
    return spark.createDataFrame([(day, movie, count, None, None, None, None, multi, nation, at) for day, movie, count, multi, nation, at in rows], schemas.SLICES)


# Only the first landing of the day's Y slice calls movie 1 a diversity film; the second has movie 2 in its place.
FIRST = [
    ("20240101", "1", 90, None, None, EARLY),
    ("20240101", "2", 80, None, None, EARLY),
    ("20240101", "1", 90, "Y", None, EARLY),
    ("20240102", "1", 70, None, None, EARLY),
    ("20240103", "2", 60, None, None, EARLY),
    ("20240103", "9", 60, None, None, EARLY),
]
AGAIN = [("20240101", "2", 85, "Y", None, LATE)]
BEFORE = [("20240101", "1", 90, "Y"), ("20240101", "2", 80, None), ("20240102", "1", 70, "Y"), ("20240103", "2", 60, None), ("20240103", "9", 60, "N")]
AFTER = [("20240101", "1", 90, None), ("20240101", "2", 80, "Y"), ("20240101", "2", 85, "Y"), ("20240102", "1", 70, None), ("20240103", "2", 60, "Y"), ("20240103", "9", 60, "N")]


def published(spark, layout):
    return sorted((r.dt, r.movieCd, r.audiCnt, r.multiMovieYn) for r in pipelines.read_enriched(spark, layout).collect())


@pytest.fixture()
def prior(spark):
    return spark.createDataFrame(META, schemas.DIMENSION)


def test_a_value_goes_with_its_last_source(spark, scratch, prior):
    layout = pipelines.Layout(scratch)
    corrections.apply_landings(spark, layout, slices(spark, FIRST), prior)
    assert published(spark, layout) == BEFORE
    feed = f"{scratch}/changes"
    assert corrections.apply_landings(spark, layout, slices(spark, AGAIN), prior, feed) == ["20240101", "20240102", "20240103"]
    assert published(spark, layout) == AFTER
    changed = [(r.change, r.dt, r.movieCd, r.audiCnt, r.multiMovieYn, r["rank"]) for r in spark.read.parquet(feed).collect()]
    assert sorted(changed, key=str) == [
        ("added", "20240101", "1", 90, None, 1),
        ("added", "20240101", "2", 80, "Y", 3),
        ("added", "20240101", "2", 85, "Y", 2),
        ("added", "20240102", "1", 70, None, 1),
        ("added", "20240103", "2", 60, "Y", 1),
        ("withdrawn", "20240101", "1", 90, "Y", 1),
        ("withdrawn", "20240101", "2", 80, None, 2),
        ("withdrawn", "20240102", "1", 70, "Y", 1),
        ("withdrawn", "20240103", "2", 60, None, 1),
    ]
    known = {r.movieCd: r.multiMovieYn for r in storage.read_snapshot(spark, layout.dimension, schemas.DIMENSION).collect()}
    assert known == {"1": None, "2": "Y", "9": "N"}
    assert pipelines.ready_to_enrich(spark, layout) == []


def test_landings_in_another_order_and_twice(spark, scratch, prior):
    layout = pipelines.Layout(scratch)
    for rows in (AGAIN, FIRST, AGAIN, FIRST[:3]):
        corrections.apply_landings(spark, layout, slices(spark, rows), prior)
    assert published(spark, layout) == AFTER


@pytest.mark.parametrize("step", ["merge_days", "ready_to_enrich", "publish_enriched"])
def test_a_stopped_correction_is_finished_by_the_next_run(spark, scratch, prior, monkeypatch, step):
    layout = pipelines.Layout(scratch)
    corrections.apply_landings(spark, layout, slices(spark, FIRST), prior)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(pipelines, step, stop)
        corrections.apply_landings(spark, layout, slices(spark, AGAIN), prior)
    corrections.apply_landings(spark, layout, None, prior)
    assert published(spark, layout) == AFTER


def test_an_empty_attribute_stays_empty(spark, scratch):
    layout = pipelines.Layout(scratch)
    corrections.apply_landings(spark, layout, slices(spark, [("20240101", "1", 9, "", None, EARLY), ("20240101", "2", 8, None, None, EARLY)]), None)
    assert published(spark, layout) == [("20240101", "1", 9, ""), ("20240101", "2", 8, None)]


def test_landings_are_worked_out_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(at):
        seen.add(1)
        return at

    counting = F.udf(counted, "timestamp").asNondeterministic()
    landings = slices(spark, FIRST).withColumn("landed_at", counting("landed_at"))
    layout = pipelines.Layout(scratch)
    corrections.land(spark, layout, landings)
    assert seen.value == len(FIRST)
    assert storage.read_dataset(spark, layout.slices, corrections.LANDED).count() == len(FIRST)
