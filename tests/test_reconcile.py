from dailyfacts.operators import reconcile
from dailyfacts.operators.reconcile import merge_slices, rank_days, tag_rows, tasks_for, union_slices, unite_slices
from dailyfacts.schemas import SLICES

# Golden days: each tuple is one raw slice row (day, movie, audience, multi, nation).
RAW = [
    ("20240101", "001", 900, None, None), ("20240101", "001", 900, "N", None), ("20240101", "001", 900, None, "K"),
    ("20240101", "002", 500, "N", None), ("20240101", "002", 500, None, "F"),
    ("20240101", "003", 500, "Y", None),
    ("20240101", "004", 500, None, "K"),
    ("20240101", "005", 100, None, None),
    ("20240102", "001", 800, None, None),
    ("20240102", "003", 300, None, "F"),
    ("20240102", "004", 300, "Y", None), ("20240102", "004", 300, None, "F"),
    ("20240103", "005", 70, "Y", None), ("20240103", "005", 60, None, "K"),
    ("20240103", "004", 10, None, None),
]

MERGED = {
    ("20240101", "001", 900, "N", "K", 1),
    ("20240101", "002", 500, "N", "F", 3),
    ("20240101", "003", 500, "Y", None, 3),
    ("20240101", "004", 500, None, "K", 3),
    ("20240101", "005", 100, None, None, 5),
    ("20240102", "001", 800, None, None, 1),
    ("20240102", "003", 300, None, "F", 2),
    ("20240102", "004", 300, "Y", "F", 2),
    ("20240103", "005", 70, "Y", "K", 1),
    ("20240103", "005", 60, "Y", "K", 2),
    ("20240103", "004", 10, None, None, 3),
}


def raw_frame(spark, rows=RAW):
    full = [(d, m, a, i + 1, i + 1, i % 3, float(i), y, n, None) for i, (d, m, a, y, n) in enumerate(rows)]
    return spark.createDataFrame(full, SLICES)


def test_golden_merge(spark):
    out = merge_slices(raw_frame(spark)).collect()
    assert {(r.dt, r.movieCd, r.audiCnt, r.multiMovieYn, r.repNationCd, r["rank"]) for r in out} == MERGED
    assert all(r.rnum == r["rank"] for r in out)


def test_repeats_and_null_audience(spark):
    rows = RAW + [RAW[0], RAW[0], ("20240101", "006", None, "Y", None)]
    out = {(r.movieCd, r.audiCnt, r["rank"]) for r in merge_slices(raw_frame(spark, rows)).where("dt = '20240101'").collect()}
    assert ("006", None, None) in out
    assert ("005", 100, 5) in out
    assert len(out) == 6


def test_union_and_tags(spark):
    a = spark.createDataFrame([("x", 1)], "movieCd string, audiCnt long")
    tagged = tag_rows(a, {"dt": "20240101", "multiMovieYn": "Y"})
    b = tag_rows(a, {"dt": "20240101", "repNationCd": None})
    u = union_slices(tagged, b)
    assert sorted(u.columns) == sorted(["movieCd", "audiCnt", "dt", "multiMovieYn", "repNationCd"])
    assert dict(u.dtypes)["repNationCd"] == "string"
    assert u.count() == 2


def test_slices_are_shuffled_once(spark):
    plan = unite_slices(raw_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_tasks_follow_the_rows(spark, monkeypatch):
    raw = raw_frame(spark)
    monkeypatch.setattr(reconcile, "ROWS_PER_TASK", 1)
    assert tasks_for(raw) == len(RAW)
    united = unite_slices(raw, tasks=tasks_for(raw))
    assert united.rdd.getNumPartitions() == len(RAW)
    assert sorted(united.collect(), key=str) == sorted(unite_slices(raw).collect(), key=str)


def test_days_ranked_whole_and_in_parts_alike(spark, monkeypatch):
    rows = [(f"2024010{i % 3 + 1}", str(i), i % 7, None, "K") for i in range(60)] + [("20240101", "x", None, "N", None)]
    df = spark.createDataFrame(rows, "dt string, movieCd string, audiCnt long, multiMovieYn string, repNationCd string")
    monkeypatch.setattr(reconcile, "ROWS_OF_WHOLE_DAY", 20)
    found = rank_days(df, sizes={"20240101": 21, "20240102": 20, "20240103": 20})
    assert found.orderBy("movieCd").collect() == rank_days(df).orderBy("movieCd").collect()
