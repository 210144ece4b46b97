"""Reports over the merged ranking, the enriched days and the landed slices.

All are aggregations keyed by day, movie or slice, so partial aggregation
runs map-side and a hot day or movie never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailyfacts.operators.ranking import approx_rank, rank_within
from dailyfacts.schemas import ATTRIBUTES


def slice_name(multi: Column, nation: Column) -> Column:
    """``all`` with no tag, ``name=value`` with one, both joined by ``&`` with two."""
    parts = F.array_compact(
        F.array(
            F.when(multi.isNotNull(), F.concat(F.lit("multiMovieYn="), multi)),
            F.when(nation.isNotNull(), F.concat(F.lit("repNationCd="), nation)),
        )
    )
    return F.when(F.size(parts) == 0, F.lit("all")).otherwise(F.array_join(parts, "&"))


def daily_top(merged: DataFrame, cut: int = 10) -> DataFrame:
    """Rows ranked ``cut`` or better; ties at the cut are all kept, nothing is trimmed."""
    return merged.where(F.col("rank").isNotNull() & (F.col("rank") <= cut))


def rerank_methods(merged: DataFrame) -> DataFrame:
    """Each merged row ranked within its day with all three tie rules."""
    base = merged.select("dt", "movieCd", "audiCnt", *ATTRIBUTES)
    return rank_within(
        base, ["dt"], "audiCnt",
        methods=("average", "min", "dense"),
        names=("rank_average", "rank_min", "rank_dense"),
    )


def approx_rerank(merged: DataFrame) -> DataFrame:
    """Each merged row with an approximate rank that never sorts a day in one place."""
    base = merged.select("dt", "movieCd", "audiCnt", *ATTRIBUTES)
    return approx_rank(base, ["dt"], "audiCnt", name="approx_rank")


def movie_run_summary(merged: DataFrame) -> DataFrame:
    """Per movie: first and last day, days ranked, best rank and peak daily audience."""
    return merged.groupBy("movieCd").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("days_ranked"),
        F.min("rank").alias("best_rank"),
        F.max("audiCnt").alias("peak_audience"),
    )


def _day_shift(dt: Column, days: int) -> Column:
    return F.date_format(F.date_add(F.to_date(dt, "yyyyMMdd"), days), "yyyyMMdd")


def rank_change_daily(merged: DataFrame) -> DataFrame:
    """Day-over-day movement of each movie's best rank; positive means it moved up."""
    best = merged.groupBy("dt", "movieCd").agg(F.min("rank").alias("best_rank"))
    prev = best.select(
        _day_shift(F.col("dt"), 1).alias("_next_dt"),
        F.col("movieCd").alias("_movie"),
        F.col("best_rank").alias("prev_best_rank"),
    )
    joined = best.join(prev, (best["dt"] == prev["_next_dt"]) & (best["movieCd"] == prev["_movie"]), "left")
    return joined.select(
        "dt",
        "movieCd",
        "best_rank",
        "prev_best_rank",
        (F.col("prev_best_rank") - F.col("best_rank")).alias("rank_change"),
        F.col("_movie").isNull().alias("is_new"),
    )


def fill_coverage_by_day(enriched_pairs: DataFrame) -> DataFrame:
    """Per day, rows still lacking each attribute before and after enrichment.

    ``enriched_pairs`` holds each merged row's attributes before (``multiMovieYn``,
    ``repNationCd``) and after (``e_multiMovieYn``, ``e_repNationCd``) enrichment.
    """
    def nulls(c: str) -> Column:
        return F.count(F.when(F.col(c).isNull(), 1))

    return enriched_pairs.groupBy("dt").agg(
        F.count(F.lit(1)).alias("merged_rows"),
        nulls("multiMovieYn").alias("merged_null_multi"),
        nulls("repNationCd").alias("merged_null_nation"),
        nulls("e_multiMovieYn").alias("enriched_null_multi"),
        nulls("e_repNationCd").alias("enriched_null_nation"),
    )


def dedupe_audit_by_day(slices: DataFrame, merged: DataFrame) -> DataFrame:
    """Per landed day: raw rows in, merged rows out, movies, and movies left with several rows."""
    raw = slices.groupBy("dt").agg(F.count(F.lit(1)).alias("raw_rows"))
    per_movie = merged.groupBy("dt", "movieCd").agg(F.count(F.lit(1)).alias("_rows"))
    out = per_movie.groupBy("dt").agg(
        F.sum("_rows").alias("merged_rows"),
        F.count(F.lit(1)).alias("movies"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("split_movies"),
    )
    joined = raw.join(out, "dt", "left")
    return joined.select(
        "dt",
        "raw_rows",
        F.coalesce("merged_rows", F.lit(0)).cast("long").alias("merged_rows"),
        F.coalesce("movies", F.lit(0)).cast("long").alias("movies"),
        F.coalesce("split_movies", F.lit(0)).cast("long").alias("split_movies"),
    )


def _unpivot_attributes(df: DataFrame, keep: list[str], value_name: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("v")) for a in ATTRIBUTES])
    return (
        df.select(*keep, F.explode(pairs).alias("_p"))
        .select(*keep, F.col("_p.attribute").alias("attribute"), F.col("_p.v").alias(value_name))
        .where(F.col(value_name).isNotNull())
    )


def attribute_conflicts(merged: DataFrame, dim: DataFrame) -> DataFrame:
    """Movies whose merged rows report an attribute value other than the one the dimension settled on."""
    facts = _unpivot_attributes(merged, ["movieCd", "dt"], "fact_value")
    per_value = facts.groupBy("movieCd", "attribute", "fact_value").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count_distinct("dt").alias("days")
    )
    settled = _unpivot_attributes(dim, ["movieCd"], "dimension_value").withColumnRenamed("movieCd", "_m").withColumnRenamed("attribute", "_a")
    joined = per_value.join(
        settled, (per_value["movieCd"] == settled["_m"]) & (per_value["attribute"] == settled["_a"]), "inner"
    )
    return joined.where(F.col("fact_value") != F.col("dimension_value")).select(
        "movieCd", "attribute", "fact_value", "dimension_value", "first_dt", "last_dt", "days"
    )


SLICE_FILTERS = (("multiMovieYn", "Y"), ("multiMovieYn", "N"), ("repNationCd", "K"), ("repNationCd", "F"))


def slice_rankings(enriched: DataFrame) -> DataFrame:
    """The four filtered daily rankings rebuilt from the enriched rows.

    A row joins each slice whose attribute equals the slice's value exactly,
    so one row can appear in two slices; each slice is ranked by audience
    with truncated average ties.
    """
    names = F.array_compact(
        F.array(*[F.when(F.col(a) == F.lit(v), F.lit(f"{a}={v}")) for a, v in SLICE_FILTERS])
    )
    members = enriched.select(
        "dt", F.explode(names).alias("slice"), "movieCd", "audiCnt", *ATTRIBUTES
    )
    return rank_within(members, ["dt", "slice"], "audiCnt", methods=("average",), names=("rank",))


def landing_delays(slices: DataFrame) -> DataFrame:
    """How late each landing of a day's slice arrived against the 10:10 UTC run on the next day."""
    landings = slices.groupBy("dt", slice_name(F.col("multiMovieYn"), F.col("repNationCd")).alias("slice"), "landed_at").agg(
        F.count(F.lit(1)).alias("rows")
    )
    due_micros = (F.unix_date(F.to_date("dt", "yyyyMMdd")).cast("long") + 1) * 86_400_000_000 + (10 * 3600 + 10 * 60) * 1_000_000
    delay = F.floor((F.unix_micros("landed_at") - due_micros) / F.lit(1_000_000)).cast("long")
    return landings.select("dt", "slice", "landed_at", "rows", delay.alias("delay_seconds"))


def weekly_ranking(merged: DataFrame, titles: DataFrame) -> DataFrame:
    """Each week's movies ranked by their audience, with their current titles.

    A movie's audience on a day is the largest of its rows. ``titles`` has
    movieCd, movieNm, dt and fetch_id; the latest non-null title counts for all
    weeks. Ties share the truncated average rank, a missing audience has none.
    """
    monday = F.date_trunc("week", F.to_date("dt", "yyyyMMdd")).cast("date")
    daily = merged.groupBy("dt", "movieCd").agg(F.max("audiCnt").alias("audience"))
    weekly = daily.groupBy(monday.alias("week_start"), "movieCd").agg(
        F.sum("audience").alias("audience"), F.count("*").alias("days")
    )
    latest = F.max(F.struct("dt", "fetch_id")).alias("at")
    named = titles.where(F.col("movieNm").isNotNull())
    newest = named.groupBy("movieCd").agg(latest)
    current = named.join(newest, "movieCd").where(F.struct("dt", "fetch_id") == F.col("at"))
    current = current.groupBy("movieCd").agg(F.min("movieNm").alias("movieNm"))
    ranked = rank_within(weekly, ["week_start"], "audience", methods=("average",), names=("rank",))
    return ranked.join(current, "movieCd", "left").select("week_start", "movieCd", "movieNm", "audience", "days", "rank")


def market_share(enriched: DataFrame) -> DataFrame:
    """Per month and attribute, each value's movies, audience and share of the audience of all its values.

    A movie counts once a day, with its row of the largest audience. An unknown
    value is a group of its own.
    """
    # The least struct has the largest audience, and nulls after everything else.
    order = F.struct(F.col("audiCnt").isNull(), -F.col("audiCnt"), *(x for a in ATTRIBUTES for x in (F.col(a).isNull(), F.col(a))))
    counted = enriched.groupBy("dt", "movieCd").agg(F.min_by(F.struct("audiCnt", *ATTRIBUTES), order).alias("row"))
    values = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(f"row.{a}").alias("value")) for a in ATTRIBUTES)))
    rows = counted.select(F.substring("dt", 1, 6).alias("month"), "movieCd", F.col("row.audiCnt").alias("count"), values.alias("of")).select("month", "movieCd", "count", "of.*")
    by_value = rows.groupBy("month", "attribute", "value").agg(F.count_distinct("movieCd").alias("movies"), F.sum("count").alias("audience"))
    whole = F.sum("audience").over(Window.partitionBy("month", "attribute"))
    return by_value.withColumn("share", F.when(whole != 0, F.col("audience") / whole))
