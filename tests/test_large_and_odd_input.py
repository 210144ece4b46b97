"""Long fields, files over several blocks, and answers that are nearly JSON."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StructType


from dailyfacts.operators import reports
from dailyfacts.plans import jobs, pipelines
from dailyfacts.sources import hourly, responses, storage


def test_long_fields(spark):
    long = "x" * 100_000
    lines = [("2024/01/01/00/a.csv", 1, "id,name,value"), ("2024/01/01/00/a.csv", 2, f'1,"{long},y",2'), ("2024/01/01/00/a.csv", 3, f"2,{long},3")]
    rows = hourly.parse_lines(spark.createDataFrame(lines, "file_path string, line_no int, line string")).orderBy("id").collect()
    assert [(r.id, r.name, r.value) for r in rows] == [(1, f"{long},y", 2), (2, long, 3)]


def test_line_numbers_of_a_file_over_several_blocks(spark, tmp_path):
    lines = [f"line {n}" + "." * (n % 90) for n in range(1, 4001)]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.csv").write_text("one\n\nthree")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = hourly.read_csv_lines(spark, str(tmp_path))
        rows = sorted(tuple(r) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [("a.csv", n, x) for n, x in enumerate(lines, 1)] + [("b.csv", 1, "one"), ("b.csv", 2, ""), ("b.csv", 3, "three")]


def answer(spark, *bodies):
    at = datetime.datetime(2024, 1, 2)
    rows = [(n, "20240101", {}, n, at, 200, body) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, dt string, params map<string,string>, page int, requested_at timestamp, status int, body string")


def test_only_one_whole_document_is_an_answer(spark):
    good = '{"result": {"rows": [{"movieCd": "1", "movieCd": "2"}]}}'
    checked = responses.validate_attempts(answer(spark, good, good + " garbage", good + good, f"{good},{good}", good[:-1], f" {good}\n"))
    assert [r.valid for r in checked.orderBy("fetch_id").collect()] == [True, False, False, False, False, True]


def test_fetched_rows_are_ingested_as_they_are(spark, scratch):
    plan = spark.createDataFrame([("20240101", {"multiMovieYn": "Y"}, 1)], "dt string, params map<string,string>, page int")
    layout = pipelines.Layout(scratch)

    def transport(request, attempt):
        return (200, '{"data": [{"movieCd": "007", "showCnt": "12"}]}') if attempt == 2 else (500, None)

    log = pipelines.fetch_days(spark, plan, transport, layout, backoff_seconds=0, path="data")
    assert log.count() == 2
    schema = StructType.fromDDL("movieCd string, showCnt bigint")
    pipelines.ingest_days(spark, log, layout, path="data", schema=schema)
    (row,) = storage.read_dataset(spark, layout.raw, schema.add("dt", "string")).collect()
    assert tuple(row) == ("007", 12, "20240101")


def test_weekly_ranking(spark):
    merged = [("20240101", "1", 5), ("20240101", "1", 7), ("20240107", "1", 3), ("20240102", "2", 10), ("20240108", "1", 1), ("20240103", "3", None)]
    titles = [("20240101", 1, "1", "Old"), ("20240109", 2, "1", "New"), ("20240110", 3, "1", None)]
    found = reports.weekly_ranking(
        spark.createDataFrame(merged, "dt string, movieCd string, audiCnt long"),
        spark.createDataFrame(titles, "dt string, fetch_id long, movieCd string, movieNm string"),
    )
    rows = sorted((str(r.week_start), r.movieCd, r.movieNm, r.audience, r.days, r.rank) for r in found.collect())
    assert rows == [("2024-01-01", "1", "New", 10, 2, 1), ("2024-01-01", "2", None, 10, 1, 1), ("2024-01-01", "3", None, None, 1, None), ("2024-01-08", "1", "New", 1, 1, 1)]


def test_weekly_ranking_keeps_what_one_task_sorts_small(spark, tables_root, capsys):
    jobs.weekly_ranking_with_titles(spark, tables_root).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
