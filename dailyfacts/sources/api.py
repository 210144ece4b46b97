"""Fetching ranking slices from the remote JSON API, keeping every raw response.

A plan is a DataFrame of requests (``dt``, ``params``, ``page``). It is spread
over ``concurrency`` partitions, so at most that many requests are in flight
at once, and each partition sends its requests one after another from a
Python worker (``mapInPandas``). A request is retried, with exponential
backoff, until its response is valid (status 200 and a JSON body whose
``result.rows`` is an array) or ``max_attempts`` is used up. Every attempt
becomes one row of the fetch log, so the log can be validated and parsed by
:mod:`dailyfacts.sources.responses` afterwards; persist it before parsing,
because a lazy plan would fetch again on every action.

The transport is a function ``(request, attempt) -> (status, body)`` taking
the request row as a dict; :func:`http_transport` calls a real endpoint and
reads the API key from an environment variable on the executors, so the key
never appears in a column or an error.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fetch function runs in Python workers; shipping this module's code with
# it means executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[dict, int], "tuple[int | None, str | None]"]

FETCH_SCHEMA = (
    "fetch_id long, dt string, params map<string,string>, page int, attempt int, "
    "requested_at timestamp, status int, body string"
)


def plan_requests(spark, days: list[str], slices: list[dict[str, str]], pages: int = 1) -> DataFrame:
    """Every (day, slice, page) to fetch, built without a cross join: each day row explodes its slices and pages."""
    slice_maps = F.array(*[F.create_map(*[F.lit(x) for kv in s.items() for x in kv]) if s else F.create_map().cast("map<string,string>") for s in slices])
    base = spark.createDataFrame([(d,) for d in days], "dt string")
    return base.select(
        "dt",
        F.explode(slice_maps).alias("params"),
        F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page"),
    )


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def is_valid_response(status: int | None, body: str | None, path: str = "result.rows") -> bool:
    """Status 200 and a body that is one JSON document with an array at ``path``."""
    if status != 200 or body is None:
        return False
    try:
        found = json.loads(body, parse_constant=_no_constant)
    except ValueError:
        return False
    for key in path.split("."):
        found = found.get(key) if isinstance(found, dict) else None
    return isinstance(found, list)


def http_transport(url: str, key_env: str, key_param: str = "key", day_param: str = "targetDt", timeout: float = 30.0) -> Transport:
    """A transport calling ``url`` with the day, the slice filter and the page as query parameters."""

    def call(request: dict, attempt: int) -> tuple[int | None, str | None]:
        query = {key_param: os.environ.get(key_env, ""), day_param: request["dt"], "curPage": str(request["page"])}
        query.update(request.get("params") or {})
        try:
            with urllib.request.urlopen(f"{url}?{urllib.parse.urlencode(query)}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return call


def fetch_slices(
    plan: DataFrame,
    transport: Transport,
    concurrency: int = 5,
    max_attempts: int = 3,
    backoff_seconds: float = 3.0,
    path: str = "result.rows",
) -> DataFrame:
    """Fetch every planned request with at most ``concurrency`` in flight; one output row per attempt.

    Each attempt gets a random ``fetch_id``, so store the rows before using them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                if request["params"] is not None and not isinstance(request["params"], dict):
                    request["params"] = dict(request["params"])
                for attempt in range(1, max_attempts + 1):
                    requested_at = pd.Timestamp.now(tz="UTC")
                    status, body = transport(request, attempt)
                    out.append(
                        {
                            "fetch_id": uuid.uuid4().int >> 65,
                            "dt": request["dt"],
                            "params": request["params"],
                            "page": request["page"],
                            "attempt": attempt,
                            "requested_at": requested_at,
                            "status": status,
                            "body": body,
                        }
                    )
                    if is_valid_response(status, body, path):
                        break
                    if attempt < max_attempts and backoff_seconds > 0:
                        time.sleep(backoff_seconds * 2 ** (attempt - 1))
            frame = pd.DataFrame(out, columns=["fetch_id", "dt", "params", "page", "attempt", "requested_at", "status", "body"])
            yield frame.astype({"page": "int32", "attempt": "int32", "status": "Int32"})

    return plan.repartition(concurrency).mapInPandas(run, FETCH_SCHEMA)
