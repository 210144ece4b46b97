"""Reconciling overlapping slices of a daily ranking into one ranking per day.

A slice is one filtered list of the ranking (for example only domestic films),
so a movie's attribute is known only on the rows of slices that filter on it.
The merge fills each attribute from the movie's other rows of the same day,
collapses rows that then agree, and ranks the day again by audience.
Order matters: fill before deduplicating, deduplicate before ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyfacts.operators.ranking import rank_whole_groups, rank_within
from dailyfacts.schemas import ATTRIBUTES

SLICE_COLUMNS = ("rnum", "rank", "rankInten", "salesShare")
#: A task sorts at most about so many rows at once, however many there are in all.
ROWS_PER_TASK = 500_000
#: A day of at most so many merged rows is ranked by sorting it in one task.
ROWS_OF_WHOLE_DAY = 1_000_000


def select_attributes(df: DataFrame, key: str = "movieCd", attrs: Sequence[str] = ATTRIBUTES, day: str | None = None) -> DataFrame:
    """Keep the key, optionally the day, and the attributes."""
    cols = [key] + ([day] if day else []) + list(attrs)
    return df.select(*cols)


def drop_slice_columns(df: DataFrame, cols: Sequence[str] = SLICE_COLUMNS) -> DataFrame:
    """Drop the positions and shares that differ between slices for the same movie."""
    return df.drop(*cols)


def tag_rows(df: DataFrame, tags: Mapping[str, str | None]) -> DataFrame:
    """Stamp rows with constant tags (the day, the slice's filter values); ``None`` gives a typed null."""
    return df.withColumns({k: F.lit(v).cast("string") for k, v in tags.items()})


def tag_from_params(df: DataFrame, params: str = "params", names: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Tag each row with its request's filter values; a tag the request does not filter on is null."""
    return df.withColumns({n: F.try_element_at(F.col(params), F.lit(n)) for n in names})


def union_slices(*slices: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a slice becomes null."""
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def fill_within_group(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Fill a null in each of ``cols`` with the smallest non-null value among rows of the same ``keys``.

    Non-null values stay. A group's rows are the slices of one movie on one
    day, so the window is bounded by the number of slices and copies.
    """
    # Numbers sort faster than texts, so the rows are sorted by the keys' hash first.
    w = Window.partitionBy(F.xxhash64(*keys), *keys)
    return df.withColumns({c: F.coalesce(F.col(c), F.min(c).over(w)) for c in cols})


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; nulls compare equal."""
    return df.distinct()


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` out to, so that what one task holds does not grow with them. This counts them."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // ROWS_PER_TASK))


def tasks_of(count: int) -> int:
    """How many tasks so many rows fill."""
    return max(1, -(-count // ROWS_PER_TASK))


def merge_slices(
    slices: DataFrame,
    day: str = "dt",
    key: str = "movieCd",
    measure: str = "audiCnt",
    attrs: Sequence[str] = ATTRIBUTES,
    tasks: int | None = None,
) -> DataFrame:
    """One ranking per day from overlapping slices.

    Per day and movie, a null attribute takes the smallest non-null value of
    the movie's rows that day; rows then equal in day, movie, audience and
    attributes become one (a movie whose slices report different audiences
    keeps one row per audience); each day is ranked by audience, descending,
    with truncated average ties, into both ``rank`` and ``rnum``. ``tasks``
    is for :func:`unite_slices`.
    """
    return rank_days(unite_slices(slices, day, key, measure, attrs, tasks), day, key, measure, attrs)


def unite_slices(
    slices: DataFrame,
    day: str = "dt",
    key: str = "movieCd",
    measure: str = "audiCnt",
    attrs: Sequence[str] = ATTRIBUTES,
    tasks: int | None = None,
) -> DataFrame:
    """The rows of :func:`merge_slices` before they are ranked.

    With many slices, :func:`tasks_for` says how many ``tasks`` keep each one's memory small.
    """
    # All steps work within one movie's day, so the rows are dealt out once for all of them.
    core = slices.select(day, key, measure, *attrs)
    dealt = core.repartition(tasks, day, key) if tasks else core.repartition(day, key)
    return dedupe_rows(fill_within_group(dealt, [day, key], attrs))


def rank_days(
    rows: DataFrame,
    day: str = "dt",
    key: str = "movieCd",
    measure: str = "audiCnt",
    attrs: Sequence[str] = ATTRIBUTES,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rank each day's united rows. They are read more than once, so a caller with much to unite stores them first.

    With ``sizes``, the number of rows of every day, the rows come in order of
    their days, and only days too large for one task are ranked in parts.
    """
    if sizes is None:
        ranked = rank_within(rows, [day], measure, names=("rank",))
    else:
        large = {d: n for d, n in sizes.items() if n > ROWS_OF_WHOLE_DAY}
        in_parts = F.col(day).isin(list(large))
        rest = sum(sizes.values()) - sum(large.values())
        ranked = rank_whole_groups(rows.where(~in_parts) if large else rows, day, measure, "rank", tasks_of(rest))
        if large:
            ranked = ranked.unionByName(rank_within(rows.where(in_parts), [day], measure, names=("rank",), tasks=tasks_of(sum(large.values()))))
    return ranked.withColumn("rnum", F.col("rank")).select(day, key, measure, *attrs, "rnum", "rank")
