"""The API fetch log: validating attempts and turning responses into raw slice rows.

One row of the log is one attempt at a request (day, slice filter, page).
An attempt is valid when its status is 200 and its body is JSON whose
records path (``result.rows`` unless named) leads to an array, possibly empty. Per request only the valid
attempt with the latest ``requested_at`` counts (ties: the larger
``fetch_id``); its records become one raw row each.

Bodies are parsed strictly (``try_parse_json``: a body cut off anywhere is
malformed) and records are read with an explicit type, all in the JVM; the
choice of attempt is a ``max_by`` aggregate, pre-aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts.schemas import ATTRIBUTES

RECORD_FIELDS = ("movieCd", "audiCnt", "rnum", "rank", "rankInten", "salesShare")
INTEGER_FIELDS = ("audiCnt", "rnum", "rank", "rankInten")

RECORDS_PATH = "result.rows"


def slice_of(params: Column) -> Column:
    """A request's slice as text: ``all`` for no filter, else ``name=value`` entries joined by ``&``."""
    entries = F.array_sort(F.transform(F.map_entries(params), lambda e: F.concat(e["key"], F.lit("="), e["value"])))
    return F.when(F.size(entries) > 0, F.array_join(entries, "&")).otherwise(F.lit("all"))


def validate_attempts(responses: DataFrame, path: str = RECORDS_PATH, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Add ``slice``, the parsed ``records`` array, ``valid`` and, for invalid attempts, a ``reason``.

    ``path`` leads from the top of an answer to its records, of which ``fields``
    are kept as text. The parser itself overlooks text after a document. So the
    body is parsed as the first of two elements: only one whole document gives
    exactly two. A key that a record repeats counts with its last value.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = "end-of-body"
    doc = F.try_parse_json(F.when(F.col("status") == 200, F.concat(F.lit("["), F.col("body"), F.lit(f',"{end}"]'))))
    whole = (F.size(F.try_variant_get(doc, "$", "array<variant>")) == 2) & (F.try_variant_get(doc, "$[1]", "string") == end)
    out = responses.withColumn("slice", slice_of(F.col("params"))).withColumn("_doc", F.when(whole, doc))
    rows_path = f"$[0].{path}"
    rows_array = F.try_variant_get(F.col("_doc"), rows_path, "array<variant>")
    records_type = "array<struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">>"
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty_body"))
        .when(F.col("_doc").isNull(), F.lit("malformed_json"))
        .when(rows_array.isNull(), F.lit("no_rows_array"))
    )
    records = F.when(reason.isNull(), F.try_variant_get(F.col("_doc"), rows_path, records_type))
    return (
        out.withColumn("reason", reason)
        .withColumn("records", records)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_doc")
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Invalid attempts with their fetch id, day and reason."""
    return validated.where(~F.col("valid")).select("fetch_id", "dt", "slice", "page", "reason")


def chosen_attempts(validated: DataFrame) -> DataFrame:
    """Per request, the valid attempt with the latest ``requested_at`` (ties: larger ``fetch_id``)."""
    order = F.struct("requested_at", "fetch_id")
    pick = F.struct("fetch_id", "params", "records")
    chosen = (
        validated.where(F.col("valid"))
        .groupBy("dt", "slice", "page")
        .agg(F.max_by(pick, order).alias("_a"))
    )
    return chosen.select("dt", "slice", "page", "_a.fetch_id", "_a.params", "_a.records")


def _integer(text: Column) -> Column:
    """Base-10 integer text as a long; anything else (``""``, ``"-"``, missing) is null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def _decimal(text: Column) -> Column:
    """Decimal number text as a double; anything else is null."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def parse_records(attempts: DataFrame) -> DataFrame:
    """One typed raw row per record of each attempt's ``records`` array, repeats kept.

    ``movieCd`` stays text exactly as sent (leading zeros kept); counts and
    positions are integers and ``salesShare`` a number, null when missing or
    unreadable; the slice tags come from the request's filter.
    """
    rows = attempts.select(
        "fetch_id", "dt", "params", F.explode("records").alias("_r")
    )
    return rows.select(
        "fetch_id",
        "dt",
        F.col("_r.movieCd").alias("movieCd"),
        *[_integer(F.col(f"_r.{f}")).alias(f) for f in INTEGER_FIELDS],
        _decimal(F.col("_r.salesShare")).alias("salesShare"),
        *[F.try_element_at(F.col("params"), F.lit(a)).alias(a) for a in ATTRIBUTES],
    )


def typed_records(attempts: DataFrame, schema: T.StructType) -> DataFrame:
    """``fetch_id``, ``dt`` and the fields of ``schema`` for each record, null where missing or unreadable.

    Text stays as sent; long, double and date fields are read from text.
    """
    read = {"bigint": _integer, "double": _decimal, "date": lambda x: F.try_to_date(x, "yyyy-MM-dd"), "string": lambda x: x}
    rows = attempts.select("fetch_id", "dt", F.explode("records").alias("_r"))
    return rows.select("fetch_id", "dt", *(read[f.dataType.simpleString()](F.col(f"_r.`{f.name}`")).alias(f.name) for f in schema))


def raw_rows(responses: DataFrame) -> DataFrame:
    """Raw slice rows of the fetch log: the records of each request's latest valid attempt."""
    return parse_records(chosen_attempts(validate_attempts(responses)))


def attempt_summary(responses: DataFrame) -> DataFrame:
    """Per day and slice: requests, attempts, invalid attempts, unanswered requests, records delivered."""
    v = validate_attempts(responses)
    chosen = F.when(F.col("valid"), F.struct("requested_at", "fetch_id", F.size("records").alias("n")))
    per_request = v.groupBy("dt", "slice", "page").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count(F.when(~F.col("valid"), 1)).alias("_invalid"),
        F.max(chosen)["n"].alias("_records"),
    )
    return per_request.groupBy("dt", "slice").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("_attempts").alias("attempts"),
        F.sum("_invalid").alias("invalid_attempts"),
        F.count(F.when(F.col("_records").isNull(), 1)).alias("unanswered"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("long").alias("records"),
    )


def refetch_list(responses: DataFrame) -> DataFrame:
    """Requests that never got a valid response, with their attempt history."""
    v = validate_attempts(responses)
    last = F.max(F.struct("requested_at", "fetch_id", "status"))
    per_request = v.groupBy("dt", "slice", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("valid").cast("int")).alias("_any_valid"),
        last.alias("_last"),
    )
    return per_request.where(F.col("_any_valid") == 0).select(
        "dt",
        "slice",
        "page",
        "attempts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.requested_at").alias("last_requested_at"),
    )
