import json

from dailyfacts.sources import api


def test_retries_until_valid_and_bounds_attempts(spark):
    plan = api.plan_requests(spark, ["20240101", "20240102"], [{}, {"repNationCd": "K"}])
    good = json.dumps({"result": {"rows": [{"movieCd": "1"}]}})

    def transport(request, attempt):
        if request["dt"] == "20240102" and request["params"] == {"repNationCd": "K"}:
            return 503, "<html/>"
        return (500, None) if attempt == 1 else (200, good)

    out = api.fetch_slices(plan, transport, concurrency=3, max_attempts=3, backoff_seconds=0).collect()
    per_request = {}
    for r in out:
        per_request.setdefault((r.dt, tuple(sorted((r.params or {}).items()))), []).append((r.attempt, r.status))
    assert per_request[("20240101", ())] == [(1, 500), (2, 200)]
    assert sorted(per_request[("20240102", (("repNationCd", "K"),))]) == [(1, 503), (2, 503), (3, 503)]
    assert len(per_request) == 4


def test_valid_response_rule():
    assert api.is_valid_response(200, '{"result":{"rows":[]}}')
    assert not api.is_valid_response(200, '{"error":{}}')
    assert not api.is_valid_response(200, '{"result":{"rows":[')
    assert not api.is_valid_response(502, '{"result":{"rows":[]}}')
