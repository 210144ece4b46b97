"""Comparing a job's rows with its reference SQL run by DuckDB over the same table files."""

import datetime as dt
import os

import duckdb

TABLES = ["boxoffice_slices", "boxoffice_responses", "movie_meta", "day_ledger", "hourly_csv_lines", "events", "lineitem"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, dict):
        return str(sorted(v.items()))
    return str(v)


def duckdb_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def same_rows(df, root, sql):
    cols, rows = duckdb_rows(root, sql)
    idx = [cols.index(c) for c in df.columns]
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    want = sorted(tuple(_norm(r[i]) for i in idx) for r in rows)
    return got == want, len(got), len(want)
