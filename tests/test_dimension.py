from pyspark.sql import functions as F

from dailyfacts.operators import dimension as dim
from dailyfacts.operators import reconcile
from dailyfacts.operators.reconcile import merge_slices
from dailyfacts.plans import pipelines
from dailyfacts.schemas import DIMENSION
from dailyfacts.sources import storage
from test_reconcile import raw_frame

GOLDEN_DIMENSION = {
    ("001", "N", "20240101", "K", "20240101"),
    ("002", "N", "20240101", "F", "20240101"),
    ("003", "Y", "20240101", "F", "20240102"),
    ("004", "Y", "20240102", "K", "20240101"),
    ("005", "Y", "20240103", "K", "20240103"),
}

GOLDEN_ENRICHED = {
    ("20240101", "001", 900, "N", "K"), ("20240101", "002", 500, "N", "F"), ("20240101", "003", 500, "Y", None),
    ("20240101", "004", 500, None, "K"), ("20240101", "005", 100, None, None),
    ("20240102", "001", 800, "N", "K"), ("20240102", "003", 300, "Y", "F"), ("20240102", "004", 300, "Y", "F"),
    ("20240103", "005", 70, "Y", "K"), ("20240103", "005", 60, "Y", "K"), ("20240103", "004", 10, "Y", "K"),
}


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_golden_dimension_and_order_independence(spark):
    merged = merge_slices(raw_frame(spark))
    assert rows(dim.build_dimension(merged)) == GOLDEN_DIMENSION
    state = None
    for day in ["20240103", "20240101", "20240102", "20240102"]:
        state = dim.upsert_dimension(state, merged.where(F.col("dt") == day))
        state = spark.createDataFrame(state.collect(), DIMENSION)
    assert rows(state) == GOLDEN_DIMENSION


def test_enrich_as_of_equals_day_by_day(spark):
    merged = merge_slices(raw_frame(spark))
    final = dim.build_dimension(merged)
    enriched = dim.enrich_as_of(merged, final).select("dt", "movieCd", "audiCnt", "multiMovieYn", "repNationCd")
    assert rows(enriched) == GOLDEN_ENRICHED
    walked = set()
    state = None
    for day in ["20240101", "20240102", "20240103"]:
        facts = merged.where(F.col("dt") == day)
        state = dim.upsert_dimension(state, facts)
        walked |= rows(dim.enrich_from_dimension(facts, state).select("dt", "movieCd", "audiCnt", "multiMovieYn", "repNationCd"))
    assert walked == GOLDEN_ENRICHED


def test_prior_values_and_undated_prior(spark):
    merged = merge_slices(raw_frame(spark))
    prior = spark.createDataFrame(
        [("001", "Y", "20231201", None, None), ("009", "N", "20230101", "F", None), ("003", None, None, "K", None)],
        DIMENSION,
    )
    out = {r.movieCd: r for r in dim.upsert_dimension(prior, merged).collect()}
    assert (out["001"].multiMovieYn, out["001"].multiMovieYn_since) == ("Y", "20231201")
    assert (out["009"].repNationCd, out["009"].repNationCd_since) == ("F", None)
    assert (out["003"].repNationCd, out["003"].repNationCd_since) == ("F", "20240102")
    assert len(out) == 6


def test_change_history_gives_every_days_version(spark):
    from dailyfacts.plans.pipelines import dimension_history, dimension_version

    merged = merge_slices(raw_frame(spark))
    prior = spark.createDataFrame([("009", "N", "20230101", None, None), ("003", None, None, "K", "20231231")], DIMENSION)
    history = dimension_history(prior, merged)
    for day in ["20240101", "20240102", "20240103"]:
        expected = dim.upsert_dimension(prior, merged.where(F.col("dt") <= day))
        assert rows(dimension_version(history, day)) == rows(expected)


def test_slice_columns_and_attribute_selection(spark):
    from dailyfacts.operators.reconcile import drop_slice_columns, select_attributes, tag_from_params

    raw = raw_frame(spark)
    assert drop_slice_columns(raw).columns == ["dt", "movieCd", "audiCnt", "multiMovieYn", "repNationCd", "landed_at"]
    assert select_attributes(raw, day="dt").columns == ["movieCd", "dt", "multiMovieYn", "repNationCd"]
    reqs = spark.createDataFrame([({"repNationCd": "K"},), ({},)], "params map<string,string>")
    tagged = sorted(((r.multiMovieYn, r.repNationCd) for r in tag_from_params(reqs).collect()), key=str)
    assert tagged == sorted([(None, None), (None, "K")], key=str)


def test_create_append_and_repeat_the_second_dimension(spark, scratch):
    from dailyfacts.plans.pipelines import create_or_append_dimension
    from dailyfacts.schemas import MERGED

    days = [("20240102", "1", 9, "Y", None, 1, 1), ("20240101", "1", 9, "N", "K", 1, 1), ("20240101", "2", 5, None, None, 2, 2)]
    enriched = spark.createDataFrame(days, MERGED)

    def stored(*chosen):
        return sorted(tuple(r) for r in create_or_append_dimension(spark, enriched, f"{scratch}/second", chosen).collect())

    assert stored("20240102") == [("1", "Y", "20240102", None, None)]
    both = [("1", "N", "20240101", "K", "20240101"), ("2", None, None, None, None)]
    assert stored("20240101") == both == stored("20240101") == stored("20240102")


def test_days_of_many_tasks_are_published_alike(spark, scratch, monkeypatch):
    rows = [(f"2024010{i % 4 + 1}", str(i % 11), i, None if i % 3 else "N", None if i % 5 else "K") for i in range(80)]
    slices = spark.createDataFrame(rows, "dt string, movieCd string, audiCnt long, multiMovieYn string, repNationCd string")
    found = []
    for name, most in (("few", 500_000), ("many", 5)):
        monkeypatch.setattr(reconcile, "ROWS_PER_TASK", most)
        layout = pipelines.Layout(f"{scratch}/{name}")
        pipelines.merge_days(spark, slices, layout, pipelines.days_of(slices))
        pipelines.refresh_and_enrich(spark, layout, None)
        found.append(sorted(map(str, pipelines.read_enriched(spark, layout).collect())))
    assert found[0] == found[1] and len(found[0]) == 80
    files = storage.data_files(spark, f"{layout.enriched}/dt=20240101")
    assert len(files) > len({f.rsplit("/", 1)[0] for f in files})  # a folder of many rows is written by several tasks
