import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailyfacts.functions import timekeys

UTC = dt.timezone.utc
VECTORS = [dt.datetime(2025, 3, 10, 15, 0, tzinfo=UTC), dt.datetime(2024, 12, 31, 15, 0, tzinfo=UTC)]


@pytest.fixture(params=["UTC", "Asia/Seoul", "America/Los_Angeles"])
def ts_frame(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark.createDataFrame([(i, v) for i, v in enumerate(VECTORS)], "i int, ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def values(df, keys):
    return [tuple(r) for r in df.select("i", *[v.alias(k) for k, v in keys.items()]).orderBy("i").collect()]


def test_time_and_local_keys(ts_frame):
    keys = timekeys.time_keys(F.col("ts"))
    assert values(ts_frame, keys)[0][1:] == ("2025-03-10", "20250310", "2025-03-10T15:00:00+00:00", "20250310T150000", "20250310T150000+0000")
    local = {k: v for k, v in timekeys.local_hour_keys(F.col("ts")).items() if k != "local_time"}
    got = values(ts_frame, local)
    assert got[0][1:] == ("2025031100", "2025", "03", "11", "00")
    assert got[1][1] == "2025010100"


def test_neighbours_and_periods(ts_frame):
    n = values(ts_frame, timekeys.neighbour_keys(F.col("ts")))
    assert n[0][1::2] == ("2025-03-10", "2025-03-10", "2025-03-09", "2025-03-11")
    assert n[1][1::2] == ("2024-12-31", "2024-12-31", "2024-12-30", "2025-01-01")


def test_daily_period_starts_at_ten_past_ten(spark):
    rows = [(0, dt.datetime(2024, 1, 2, 10, 9, 59, tzinfo=UTC)), (1, dt.datetime(2024, 1, 2, 10, 10, 0, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "i int, ts timestamp")
    keys = timekeys.interval_bounds(F.col("ts"))
    got = df.select("i", F.date_format(keys["day_start"], "yyyy-MM-dd HH:mm:ss").alias("s"), keys["logical_ds"].alias("d")).orderBy("i").collect()
    assert [(r.s, r.d) for r in got] == [("2024-01-01 10:10:00", "2024-01-01"), ("2024-01-02 10:10:00", "2024-01-02")]
