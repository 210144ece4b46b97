"""The movie attribute dimension and enrichment of facts from it.

The dimension holds one row per movie and, per attribute, the earliest known
value and the day it became known (``<attr>_since``). Candidates are the
prior value with its day and every non-null value on a fact row with that
row's day; the smallest day wins, then the smallest value. Folding is a
minimum, so it gives the same result for any order of days and for days
folded in twice.

A prior value whose day is unknown (null ``_since``) loses to any dated
candidate and is kept only when no dated candidate exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailyfacts.schemas import ATTRIBUTES, DIMENSION


def _candidate(day: Column, value: Column) -> Column:
    """A sortable candidate: dated before undated, then earliest day, then smallest value."""
    return F.when(value.isNotNull(), F.struct(day.isNull().alias("undated"), day.alias("day"), value.alias("value")))


def _from_candidates(cands: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    best = cands.groupBy(key).agg(*[F.min(f"_c_{a}").alias(f"_c_{a}") for a in attrs])
    cols = [F.col(key)]
    for a in attrs:
        cols += [F.col(f"_c_{a}.value").alias(a), F.col(f"_c_{a}.day").alias(f"{a}_since")]
    return best.select(*cols)


def fact_candidates(facts: DataFrame, key: str = "movieCd", attrs: Sequence[str] = ATTRIBUTES, day: str = "dt") -> DataFrame:
    return facts.select(key, *[_candidate(F.col(day), F.col(a)).alias(f"_c_{a}") for a in attrs])


def prior_candidates(dim: DataFrame, key: str = "movieCd", attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    return dim.select(key, *[_candidate(F.col(f"{a}_since"), F.col(a)).alias(f"_c_{a}") for a in attrs])


def build_dimension(facts: DataFrame, key: str = "movieCd", attrs: Sequence[str] = ATTRIBUTES, day: str = "dt") -> DataFrame:
    """One row per key of ``facts``: per attribute, the non-null value of the earliest day (smallest on a tie)."""
    return _from_candidates(fact_candidates(facts, key, attrs, day), key, attrs)


def upsert_dimension(
    prior: DataFrame | None,
    facts: DataFrame,
    key: str = "movieCd",
    attrs: Sequence[str] = ATTRIBUTES,
    day: str = "dt",
    tasks: int | None = None,
) -> DataFrame:
    """Fold fact rows into a prior dimension.

    Keys absent from ``facts`` keep their prior row; new keys are added; each
    attribute takes the earliest candidate. With no prior dimension this is
    :func:`build_dimension`. One aggregation over the union of candidates, so
    the prior rows and the facts are shuffled once, pre-aggregated map-side.
    Aggregating sorts the rows, and a movie has few rows in any one file, so with
    many rows it is better to deal them out to so many ``tasks`` first.
    """
    cands = fact_candidates(facts, key, attrs, day)
    if prior is not None:
        cands = prior_candidates(prior, key, attrs).unionByName(cands)
    if tasks:
        cands = cands.repartition(tasks, key)
    return _from_candidates(cands, key, attrs)


def dimension_as_of(prior: DataFrame | None, facts: DataFrame, as_of: str, day: str = "dt", **kw) -> DataFrame:
    """The dimension after folding in only the days up to ``as_of`` (``yyyyMMdd`` text order)."""
    return upsert_dimension(prior, facts.where(F.col(day) <= F.lit(as_of)), day=day, **kw)


def _dim_side(dim: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    cols = [F.col(key).alias("_d_key")]
    for a in attrs:
        cols += [F.col(a).alias(f"_d_{a}"), F.col(f"{a}_since").alias(f"_d_{a}_since")]
    return dim.select(*cols)


def enrich_as_of(
    facts: DataFrame,
    dim: DataFrame,
    key: str = "movieCd",
    attrs: Sequence[str] = ATTRIBUTES,
    day: str = "dt",
    filled_prefix: str = "",
) -> DataFrame:
    """Fill null attributes of fact rows from the dimension as it stood on each row's day.

    A null takes the dimension's value only when that value's ``_since`` day
    is on or before the row's day; non-null values stay; no rows are added or
    dropped. Because the dimension keeps the earliest candidate, this equals
    folding the days in order and filling each day from the dimension of that
    moment, so old days never see values learned later. With
    ``filled_prefix`` the filled values go to new columns ``<prefix><attr>``
    and the original ones are kept.
    """
    side = _dim_side(dim, key, attrs)
    joined = facts.join(side, facts[key] == side["_d_key"], "left")
    filled = {
        f"{filled_prefix}{a}": F.coalesce(F.col(a), F.when(F.col(f"_d_{a}_since") <= F.col(day), F.col(f"_d_{a}")))
        for a in attrs
    }
    extra = [c for c in filled if c not in facts.columns]
    return joined.withColumns(filled).select(*facts.columns, *extra)


def enrich_from_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str = "movieCd",
    attrs: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Fill null attributes of fact rows from the dimension's current values, whatever their day."""
    side = _dim_side(dim, key, attrs)
    joined = facts.join(side, facts[key] == side["_d_key"], "left")
    return joined.withColumns({a: F.coalesce(F.col(a), F.col(f"_d_{a}")) for a in attrs}).select(*facts.columns)


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], DIMENSION)
