"""Ranking rows within groups by a measure, descending, without sorting a whole group.

The ranking follows one rule: within a group, ``a = 1 + rows with a larger
measure`` and ``b = rows with a measure greater or equal`` (itself included).

* ``average`` (default): ``floor((a + b) / 2)``, the truncated average position
  of the tie group, so 90 70 70 70 50 rank 1 3 3 3 5;
* ``min``: ``a`` (SQL ``RANK``), so 1 2 2 2 5;
* ``dense``: ``1 + distinct larger values`` (SQL ``DENSE_RANK``), so 1 2 2 2 3.

A null measure gets a null rank and does not count for other rows.

A ``Window.partitionBy(day).orderBy(measure)`` would put a whole day into one
task, and one day can hold a large share of all rows. Instead the ranks come
from counts per distinct value: each group's distinct values are cut into
buckets at approximate quantiles (``percentile_approx`` merges partial
sketches, so a hot group is summarised map-side). Prefix sums over the buckets
(at most ``2 * buckets`` rows per group) plus prefix sums inside one bucket
(about ``1 / buckets`` of a group's distinct values) give the exact position of
every value. Only bounded windows remain, and the value counts join back to
the rows on (group, value). Groups known to be small can be sorted whole
instead, with :func:`rank_whole_groups`.

:func:`approx_rank` skips the inner sort: it buckets rows at row-weighted
quantiles and gives every row of a bucket the bucket's middle position, which
is exact for values that sit on a cut and otherwise off by at most half a
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METHODS = ("average", "min", "dense")


def _cut_points(values: DataFrame, by: Sequence[str], measure: str, n_cuts: int, accuracy: int) -> DataFrame:
    """Per group, ``n_cuts`` approximate quantiles of ``measure``, largest first."""
    fractions = [(n_cuts - i) / (n_cuts + 1) for i in range(n_cuts)]
    return values.groupBy(*by).agg(
        F.percentile_approx(measure, fractions, accuracy).alias("_cuts")
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating null keys as equal, keeping the left side's key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def _bucketed(values: DataFrame, cuts: DataFrame, by: Sequence[str], measure: str, bits: int) -> DataFrame:
    """Bucket of each value among ``2 ** bits - 1`` cuts sorted largest first.

    ``_pos`` counts the cuts above the value, found by a binary search of
    ``bits`` halving steps folded in one ``aggregate`` expression. A value
    equal to the next cut gets a bucket of its own, right after the values
    strictly between the two neighbouring cuts, so buckets ascend as the value
    descends.
    """
    n_cuts = 2**bits - 1
    cut = F.col("_cuts")
    value = F.col(measure)
    steps = F.array(*[F.lit(2**k) for k in range(bits - 1, -1, -1)])
    search = F.aggregate(
        steps,
        F.lit(0),
        lambda pos, step: F.when(F.try_element_at(cut, pos + step) > value, pos + step).otherwise(pos),
    )
    joined = _join_null_safe(values, cuts, list(by), "left").withColumn("_pos", search)
    on_cut = (F.col("_pos") < n_cuts) & (F.try_element_at("_cuts", F.col("_pos") + 1) == F.col(measure))
    return joined.withColumn("_bucket", F.col("_pos") * 2 + on_cut.cast("int")).drop("_cuts", "_pos")


def _with_group_keys(df: DataFrame, by: Sequence[str], measure: str, ranks: DataFrame, rank_cols: Sequence[str]) -> DataFrame:
    """Left-join ``ranks`` (one row per group and value) back onto the rows, null-safe on the group."""
    keys = [measure, *by]  # the measure first: it tells most rows apart, and numbers sort faster than texts
    renamed = ranks.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *rank_cols)
    cond = [df[k].eqNullSafe(renamed[f"_k{i}"]) for i, k in enumerate(keys)]
    return df.join(renamed, on=cond, how="left").drop(*[f"_k{i}" for i in range(len(keys))])


def deal_in_order(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deal ``rows`` out to ``tasks`` tasks in order of ``keys``, with equal keys in one task.

    Steps that group by the keys, and a writer that parts rows by the first
    one, then take the rows as they lie, with no other shuffle.
    """
    if tasks > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartitionByRange(tasks, *keys)
    return rows.repartitionByRange(*keys)  # with no number, adaptive execution unites small tasks, so small groups get few files


def _ranked_in_order(
    df: DataFrame, by: Sequence[str], measure: str, ranks: DataFrame, rank_cols: Sequence[str], tasks: int
) -> DataFrame:
    """Bring ``ranks`` to the rows by dealing both out together, in order of group and value. Only ties have to share a task."""
    both = df.withColumn("_is_row", F.lit(True)).unionByName(ranks.withColumn("_is_row", F.lit(False)), allowMissingColumns=True)
    ties = Window.partitionBy(*by, measure)
    dealt = deal_in_order(both, tasks, *by, measure)
    return dealt.withColumns({c: F.max(c).over(ties) for c in rank_cols}).where("_is_row").drop("_is_row")


def rank_whole_groups(df: DataFrame, by: str, measure: str, name: str, tasks: int) -> DataFrame:
    """Add the truncated average rank by sorting each group in one task, which is the fastest way for groups that fit one.

    The rows come in order of their groups, dealt out to so many ``tasks``.
    """
    group = Window.partitionBy(by).orderBy(F.col(measure).desc_nulls_last())
    to_here = F.count(measure).over(group.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    average = F.floor((F.rank().over(group) + to_here) / 2).cast("long")
    return deal_in_order(df, tasks, by).withColumn(name, F.when(F.col(measure).isNotNull(), average))


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    methods: Sequence[str] = ("average",),
    names: Sequence[str] | None = None,
    bucket_bits: int = 6,
    accuracy: int = 10000,
    tasks: int | None = None,
) -> DataFrame:
    """Add exact descending ranks of ``measure`` within groups ``by``.

    ``methods`` picks the tie rule of each added column (see the module doc);
    ``names`` are the column names, by default ``rank_<method>``. Ranks are
    exact for any ``bucket_bits``; it only sets how finely a group is split.
    With ``tasks`` the ranked rows are dealt out to so many tasks in order of
    group and value, so a caller can write them by group as they are.
    """
    by = list(by)
    names = list(names) if names is not None else [f"rank_{m}" for m in methods]
    unknown = set(methods) - set(METHODS)
    if unknown:
        raise ValueError(f"unknown rank methods {sorted(unknown)}; expected {METHODS}")

    counts = df.where(F.col(measure).isNotNull()).groupBy(*by, measure).agg(F.count(F.lit(1)).alias("_n"))
    cuts = _cut_points(counts, by, measure, 2**bucket_bits - 1, accuracy)
    values = _bucketed(counts, cuts, by, measure, bucket_bits)

    totals = values.groupBy(*by, "_bucket").agg(F.sum("_n").alias("_bn"), F.count(F.lit(1)).alias("_bd"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bd").over(earlier), F.lit(0)).alias("_off_d"),
    )

    inside = Window.partitionBy(*by, "_bucket").orderBy(F.col(measure).desc())
    above = inside.rowsBetween(Window.unboundedPreceding, -1)
    within = values.select(
        *by,
        measure,
        "_bucket",
        "_n",
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_in_n"),
        (F.row_number().over(inside) - 1).alias("_in_d"),
    )

    positioned = _join_null_safe(within, offsets, [*by, "_bucket"], "inner")
    a = F.lit(1) + F.col("_off_n") + F.col("_in_n")
    exprs = {
        "average": F.floor((a * 2 - 1 + F.col("_n")) / 2).cast("long"),
        "min": a.cast("long"),
        "dense": (F.lit(1) + F.col("_off_d") + F.col("_in_d")).cast("long"),
    }
    ranks = positioned.select(*by, measure, *[exprs[m].alias(n) for m, n in zip(methods, names)])
    if tasks:
        return _ranked_in_order(df, by, measure, ranks, names, tasks)
    return _with_group_keys(df, by, measure, ranks, names)


def approx_rank(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    name: str = "approx_rank",
    bucket_bits: int = 9,
    accuracy: int = 100000,
) -> DataFrame:
    """Add an approximate truncated-average rank without any per-row sort.

    Rows are bucketed at ``2 ** bucket_bits - 1`` row-weighted quantiles of their
    group. A bucket holding one value (it sits on a cut) gets its exact tie
    rank; any other bucket holds at most about ``1 / 2 ** bucket_bits`` of the
    group plus the sketch error (``1 / accuracy``), and all its rows get its
    middle position, so the error is at most half of that. Larger values never
    get a larger rank. A null measure gets a null rank.
    """
    by = list(by)
    present = df.where(F.col(measure).isNotNull())
    cuts = _cut_points(present, by, measure, 2**bucket_bits - 1, accuracy)
    rows = _bucketed(df, cuts, by, measure, bucket_bits)
    totals = rows.where(F.col(measure).isNotNull()).groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    positions = totals.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)],
        F.col("_bucket").alias("_b"),
        (F.lit(1) + F.coalesce(F.sum("_bn").over(earlier), F.lit(0)) + F.floor((F.col("_bn") - 1) / 2))
        .cast("long")
        .alias(name),
    )
    cond = [rows[c].eqNullSafe(positions[f"_g{i}"]) for i, c in enumerate(by)] + [rows["_bucket"] == positions["_b"]]
    joined = rows.join(positions, on=cond, how="left")
    return joined.drop(*[f"_g{i}" for i in range(len(by))], "_b", "_bucket")
