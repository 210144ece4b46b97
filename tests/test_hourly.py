from pathlib import Path

from dailyfacts.schemas import HOURLY_LINES
from dailyfacts.plans import hourly_totals
from dailyfacts.sources import hourly
from dailyfacts.streaming import incremental

# Made-up landing lines for the test, with a byte-order mark, carriage returns,
# quoted commas, a repeated header, a short line and a file with another column order.
LINES = [
    ("2025/03/12/00/a.csv", 1, "﻿id,name,value\r"),
    ("2025/03/12/00/a.csv", 2, '1,"Kim, Lee",10\r'),
    ("2025/03/12/00/a.csv", 3, "id,name,value\r"),
    ("2025/03/12/00/a.csv", 4, "2,  padded ,12.0\r"),
    ("2025/03/12/00/a.csv", 5, "3\r"),
    ("2025/03/12/00/a.csv", 6, ""),
    ("2025/03/12/01/b.csv", 1, "name,id,value,note"),
    ("2025/03/12/01/b.csv", 2, "x,7,n/a,"),
    ("2025/03/12/01/b.csv", 3, ",8,9,z"),
]


def test_parse_and_quarantine(spark):
    df = spark.createDataFrame(LINES, HOURLY_LINES)
    rows = sorted(tuple(r) for r in hourly.parse_lines(df).collect())
    assert rows == [
        ("2025/03/12/00/a.csv", 2, "2025031200", 1, "Kim, Lee", 10),
        ("2025/03/12/00/a.csv", 4, "2025031200", 2, "  padded ", None),
        ("2025/03/12/01/b.csv", 2, "2025031201", 7, "x", None),
        ("2025/03/12/01/b.csv", 3, "2025031201", 8, "", 9),
    ]
    rejects = sorted(tuple(r) for r in hourly.rejected_lines(df).collect())
    assert rejects == [
        ("2025/03/12/00/a.csv", 3, "header"),
        ("2025/03/12/00/a.csv", 5, "width"),
        ("2025/03/12/00/a.csv", 6, "empty"),
    ]


def test_streamed_files_are_read_by_blocks(spark, scratch):
    folder = Path(scratch) / "landing/2025/03/12/00"
    folder.mkdir(parents=True)
    text = "id,name,value\n" + "".join(f"{n},name {n},{n % 7}\n" for n in range(1, 40_001))
    (folder / "a[1] 50%.csv").write_text(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        for late in ("b.csv", None):
            incremental.stream_hourly_csv(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
            if late:
                (folder / late).write_text("value,id\n5,1\n")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = hourly_totals.accepted_rows(spark, f"{scratch}/out")
    assert rows.where("file_path like '%50\\%.csv' and id = line_no - 1 and name = concat('name ', id)").count() == 40_000
    assert [tuple(r) for r in hourly_totals.totals(spark, f"{scratch}/out").collect()] == [("2025031200", 40_001, 0, 40_000, 40_001, sum(n % 7 for n in range(1, 40_001)) + 5)]


def test_numbers_end_with_their_last_digit(spark):
    lines = [("2025/03/12/00/a.csv", 1, "id,value"), ("2025/03/12/00/a.csv", 2, "1,12\r\r"), ("2025/03/12/00/a.csv", 3, "2,12\r")]
    assert sorted((r.id, r.value) for r in hourly.parse_lines(spark.createDataFrame(lines, HOURLY_LINES)).collect()) == [(1, None), (2, 12)]


def test_hourly_totals_count_each_file_once(spark, scratch):
    def load(*files):
        rows = [(path, n, line) for path, text in files for n, line in enumerate(text.split("\n"), 1)]
        hourly_totals.load_files(spark, spark.createDataFrame(rows, HOURLY_LINES), scratch)

    def totals():
        return {r.hour_key: tuple(r)[1:] for r in hourly_totals.totals(spark, scratch).collect()}

    first = ("2025/03/12/00/a.csv", "id,name,value\n1,x,10\n1,x,10\n2,y,n/a\n3")
    load(first, ("2025/03/12/01/a.csv", "id,name,value"))
    assert totals() == {"2025031200": (3, 1, 2, 2, 20), "2025031201": (0, 0, 0, 0, None)}
    load(first)
    load(("2025/03/12/00/late.csv", f"value,id\n{2**63 - 21},2\n5,\n"))
    assert totals()["2025031200"] == (5, 2, 2, 4, None)
    load(("2025/03/12/00/late.csv", "value,id\n7,4"))
    assert totals()["2025031200"] == (4, 1, 3, 3, 27)
    load(("2025/03/12/00/a.csv", "id,name,value"))
    assert totals()["2025031200"] == (1, 0, 1, 1, 7)
    assert [r.id for r in hourly_totals.accepted_rows(spark, scratch).collect()] == [4]
