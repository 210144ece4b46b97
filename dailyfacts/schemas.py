"""Explicit schemas for every dataset the library reads or writes.

Every read passes one of these, so day keys stay text (``20240101`` would
otherwise be inferred as an integer) and all-null partition columns stay
typed as strings.
"""

from pyspark.sql import types as T

# Landed raw rows of the ranking slices, one per record of a slice's list.
SLICES = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("movieCd", T.StringType()),
        T.StructField("audiCnt", T.LongType()),
        T.StructField("rnum", T.LongType()),
        T.StructField("rank", T.LongType()),
        T.StructField("rankInten", T.LongType()),
        T.StructField("salesShare", T.DoubleType()),
        T.StructField("multiMovieYn", T.StringType()),
        T.StructField("repNationCd", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# API fetch log: one row per attempt, with the raw response body.
RESPONSES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("page", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Raw rows parsed from the fetch log (the ingest output).
RAW = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("movieCd", T.StringType()),
        T.StructField("audiCnt", T.LongType()),
        T.StructField("rnum", T.LongType()),
        T.StructField("rank", T.LongType()),
        T.StructField("rankInten", T.LongType()),
        T.StructField("salesShare", T.DoubleType()),
        T.StructField("multiMovieYn", T.StringType()),
        T.StructField("repNationCd", T.StringType()),
    ]
)

# One reconciled ranking row per day, movie, audience and attribute pair.
MERGED = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("movieCd", T.StringType()),
        T.StructField("audiCnt", T.LongType()),
        T.StructField("multiMovieYn", T.StringType()),
        T.StructField("repNationCd", T.StringType()),
        T.StructField("rnum", T.LongType()),
        T.StructField("rank", T.LongType()),
    ]
)

# The movie attribute dimension, with the day each value became known.
DIMENSION = T.StructType(
    [
        T.StructField("movieCd", T.StringType()),
        T.StructField("multiMovieYn", T.StringType()),
        T.StructField("multiMovieYn_since", T.StringType()),
        T.StructField("repNationCd", T.StringType()),
        T.StructField("repNationCd_since", T.StringType()),
    ]
)

# Completion records: one row each time a dataset finished writing a day.
DAY_LEDGER = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# The library's own ledger adds a status: a day is "started" before its data
# is written and "done" after, so a half-written day never looks complete.
LEDGER = T.StructType(list(DAY_LEDGER.fields) + [T.StructField("status", T.StringType())])

# Lines of landed hourly CSV files, one row per line, in file order.
HOURLY_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed rows of the hourly CSV files.
HOURLY_ROWS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("hour_key", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "boxoffice_slices": SLICES,
    "boxoffice_responses": RESPONSES,
    "movie_meta": DIMENSION,
    "day_ledger": DAY_LEDGER,
    "hourly_csv_lines": HOURLY_LINES,
}

MERGED_COLUMNS = [f.name for f in MERGED.fields]
ATTRIBUTES = ("multiMovieYn", "repNationCd")
