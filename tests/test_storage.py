import os

from pyspark.sql import functions as F

from dailyfacts import schemas
from dailyfacts.sources import storage

MERGED_ROWS = [
    ("20240101", "001", 900, None, "K", 1, 1),
    ("20240101", "002", 500, "N", "F", 2, 2),
    ("20240102", "001", 800, None, None, 1, 1),
    ("20240103", "003", 10, "Y", None, 1, 1),
]
PARTS = ["dt", "multiMovieYn", "repNationCd"]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.MERGED)


def read_all(spark, base):
    return sorted(tuple(r) for r in storage.read_dataset(spark, base, schemas.MERGED).select(*schemas.MERGED_COLUMNS).collect())


def test_replace_days_moves_rows_and_clears_empty_days(spark, scratch):
    base = f"{scratch}/enriched"
    counts = storage.replace_partitions(spark, frame(spark, MERGED_ROWS), base, PARTS, ["20240101", "20240102", "20240103"])
    assert counts == {"20240101": 2, "20240102": 1, "20240103": 1}
    # The movie of 20240101 gains an attribute, and 20240102 becomes empty; 20240103 is not named.
    moved = [("20240101", "001", 900, "Y", "K", 1, 1), ("20240101", "002", 500, "N", "F", 2, 2)]
    counts = storage.replace_partitions(spark, frame(spark, moved), base, PARTS, ["20240101", "20240102"])
    assert counts == {"20240101": 2, "20240102": 0}
    assert read_all(spark, base) == sorted(moved + [MERGED_ROWS[3]])


def test_rerun_in_any_order_keeps_one_copy(spark, scratch):
    base = f"{scratch}/merged"
    df = frame(spark, MERGED_ROWS)
    days = ["20240101", "20240102", "20240103"]
    storage.replace_partitions(spark, df, base, ["dt"], days)
    storage.replace_partitions(spark, df, base, ["dt"], list(reversed(days)))
    storage.replace_partitions(spark, df, base, ["dt"], ["20240103"])
    assert read_all(spark, base) == sorted(MERGED_ROWS)


def test_read_days_lists_only_named_days_and_keeps_types(spark, scratch):
    base = f"{scratch}/days"
    storage.write_partitioned(frame(spark, MERGED_ROWS), base, ["dt"])
    out = storage.read_day_range(spark, base, schemas.MERGED, "20240102", "20240103")
    assert dict(out.dtypes)["dt"] == "string"
    assert dict(out.dtypes)["repNationCd"] == "string"
    assert sorted(r.dt for r in out.collect()) == ["20240102", "20240103"]
    only_nulls = storage.read_days(spark, base, schemas.MERGED, ["20240102"])
    assert only_nulls.where(F.col("multiMovieYn").isNull()).count() == 1


def test_mixed_layout_reads_loose_files_and_keyed_folders(spark, scratch):
    base = f"{scratch}/landing"
    rows = [
        ("20240101", "001", 9, 1, 1, 0, 1.0, None, None, None),
        ("20240101", "001", 9, 1, 1, 0, 1.0, None, None, None),
        ("20240101", "002", 8, 2, 2, 0, 1.0, "Y", None, None),
        ("20240101", "003", 7, 3, 3, 0, 1.0, None, "K", None),
        ("20240102", "004", 6, 1, 1, 0, 1.0, "N", None, None),
        ("20240102", "005", 5, 1, 1, 0, 1.0, None, "a/b=c", None),
    ]
    storage.write_slice_landing(spark.createDataFrame(rows, schemas.SLICES), base)
    assert os.path.isdir(f"{base}/dt=20240101/multiMovieYn=Y")
    back = storage.read_mixed_layout(spark, base, schemas.SLICES, ["dt", "multiMovieYn", "repNationCd"])
    def key(r):
        return tuple(str(x) for x in r)

    assert sorted((tuple(r) for r in back.collect()), key=key) == sorted(rows, key=key)


def test_snapshots_are_versioned(spark, scratch):
    base = f"{scratch}/dim"
    assert storage.read_snapshot(spark, base, schemas.DIMENSION).count() == 0
    first = spark.createDataFrame([("001", "Y", "20240101", None, None)], schemas.DIMENSION)
    storage.write_snapshot(spark, first, base)
    current = storage.read_snapshot(spark, base, schemas.DIMENSION)
    storage.write_snapshot(spark, current.withColumn("repNationCd", F.lit("K")), base)
    os.makedirs(f"{base}/v=000009")
    assert storage.read_snapshot(spark, base, schemas.DIMENSION).collect()[0].repNationCd == "K"
    assert storage.latest_snapshot_path(spark, base).endswith("v=000002")


def test_ledger_completion(spark, scratch):
    ledger = storage.Ledger(spark, f"{scratch}/ledger")
    ledger.start("merged", ["20240101", "20240102"])
    ledger.done("merged", {"20240101": 3})
    assert [r.dt for r in ledger.complete_days("merged").collect()] == ["20240101"]
