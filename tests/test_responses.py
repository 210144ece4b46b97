import datetime as dt
import json

from dailyfacts.sources import responses
from dailyfacts.schemas import RESPONSES

T0 = dt.datetime(2024, 1, 2, 10, 10)


def body(rows):
    return json.dumps({"result": {"type": "daily", "day": "20240101", "page": 1, "rows": rows}})


def log(spark, attempts):
    rows = [(i + 1, d, p, pg, T0 + dt.timedelta(seconds=i), st, b) for i, (d, p, pg, st, b) in enumerate(attempts)]
    return spark.createDataFrame(rows, RESPONSES)


def test_records_typed_and_latest_valid_attempt_wins(spark):
    attempts = [
        ("20240101", {}, 1, 500, "oops"),
        ("20240101", {}, 1, 200, body([{"movieCd": "007", "audiCnt": "9", "rnum": "1", "rank": "1", "salesShare": "12.5"}])),
        ("20240101", {"repNationCd": "K"}, 1, None, None),
        ("20240101", {"repNationCd": "K"}, 1, 200, '{"result":{"rows":[{"movieCd":"1"'),
        ("20240101", {"multiMovieYn": "Y"}, 1, 200, '{"error":{"code":"E1"}}'),
        ("20240101", {"multiMovieYn": "N"}, 1, 200, body([])),
        ("20240101", {"multiMovieYn": "N"}, 2, 200, body([{"movieCd": "0100 ", "audiCnt": "", "rankInten": "-3"},
                                                         {"movieCd": "0100 ", "audiCnt": "-", "rankInten": "-3"}])),
    ]
    raw = responses.raw_rows(log(spark, attempts)).collect()
    by_movie = sorted((r.movieCd, r.audiCnt, r.rankInten, r.salesShare, r.multiMovieYn, r.repNationCd) for r in raw)
    assert by_movie == [("007", 9, None, 12.5, None, None), ("0100 ", None, -3, None, "N", None), ("0100 ", None, -3, None, "N", None)]
    reasons = {r.fetch_id: r.reason for r in responses.quarantine(responses.validate_attempts(log(spark, attempts))).collect()}
    assert reasons == {1: "http_500", 3: "no_response", 4: "malformed_json", 5: "no_rows_array"}


def test_summary_and_refetch_list(spark):
    attempts = [
        ("20240101", {}, 1, 503, "<html/>"),
        ("20240101", {}, 1, 200, body([{"movieCd": "1"}, {"movieCd": "2"}])),
        ("20240101", {"repNationCd": "F"}, 1, 429, None),
        ("20240101", {"repNationCd": "F"}, 1, None, None),
    ]
    summary = {r.slice: tuple(r)[2:] for r in responses.attempt_summary(log(spark, attempts)).collect()}
    assert summary == {"all": (1, 2, 1, 0, 2), "repNationCd=F": (1, 2, 2, 1, 0)}
    refetch = responses.refetch_list(log(spark, attempts)).collect()
    assert [(r.slice, r.attempts, r.last_status) for r in refetch] == [("repNationCd=F", 2, None)]
