"""Datasets on a shared file system: partitioned Parquet, versioned snapshots and a ledger.

* Day-partitioned datasets are Hive-style ``key=value`` directories. A reload
  names its days; every partition of a named day is replaced, including
  partitions whose rows moved elsewhere and days that became empty, and
  other days are untouched (:func:`replace_partitions`).
* A snapshot (the dimension) is written as a new complete version next to the
  old ones; readers take the newest version whose ``_SUCCESS`` marker exists,
  so they see the previous version until the new one is complete.
* The ledger is append-only: a day is ``started`` before its data is written
  and ``done`` after, so a half-written day never counts as finished.

File-system calls go through Hadoop's ``FileSystem`` API of the session, so
the same code runs on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts.schemas import LEDGER
from dailyfacts.session import new_run_dir

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


# -- file system -----------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path``, recursively; hidden and marker files are skipped."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        leaf = name.rsplit("/", 1)[-1]
        if not leaf.startswith(("_", ".")):
            found.append(name)
    return found


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme, as listings report it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def relative_path(spark: SparkSession, path, root: str):
    """A file's path (a URI column such as ``_metadata.file_path``) relative to the folder ``root``."""
    fs, p = _fs(spark, root)
    plain = fs.makeQualified(p).toUri().getPath().rstrip("/")
    return F.regexp_extract(_unescape(path), "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?\\Q" + plain + "\\E/(.*)$", 2)


# -- partitioned datasets --------------------------------------------------

def write_partitioned(df: DataFrame, base: str, partitions: Sequence[str] = ("dt",), mode: str = "append") -> str:
    """Write ``df`` as Parquet partitioned by ``partitions`` (by ``dt`` if none); returns ``base``.

    Rows are rebalanced on the partition columns first, so each output
    partition is written by few tasks (few files per directory) while
    adaptive execution splits a partition that is too large, such as a hot
    day, over several tasks.
    """
    partitions = list(partitions) or ["dt"]
    df.hint("rebalance", *partitions).write.mode(mode).partitionBy(*partitions).parquet(base)
    return base


def _escape(value: str | None) -> str:
    """A partition value as Spark writes it in a path: escaped, with null and empty as the default partition."""
    if value is None or value == "":
        return DEFAULT_PARTITION
    out = []
    for ch in value:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append("%%%02X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)


def _day_files(spark: SparkSession, base: str, day_dirs: dict[str, str], parallel: int = 16) -> set[str]:
    """Data files under the named day directories only (other days are not listed).

    Day directories are listed a few at a time, since on an object store each
    listing is a round trip.
    """
    present = set(list_dirs(spark, base))
    targets = [f"{base.rstrip('/')}/{name}" for name in day_dirs.values() if name in present]
    files: set[str] = set()
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for found in pool.map(lambda path: data_files(spark, path), targets):
            files.update(found)
    return files


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    base: str,
    partitions: Sequence[str],
    days: Iterable[str],
    day_col: str = "dt",
    max_parallel_days: int = 8,
    in_order: bool = False,
) -> dict[str, int]:
    """Replace every partition of the named ``days`` with the rows of ``df``.

    One dynamic-overwrite job writes all named days; it replaces exactly the
    leaf partitions that receive rows. A named day that still holds a file
    from before afterwards (it became empty, or rows moved to other
    attribute values) is then overwritten as a whole directory, a few days at a
    time. Their rows are worked out once, for all of them, and kept in the
    shared work folder. Days not named are not touched. Rows that already lie
    ``in_order`` of their days are written from the tasks that hold them. Returns
    the rows now stored per named day, counted from the written files' footers.
    """
    days = sorted(set(days))
    partitions = list(partitions)
    if not days:
        return {}
    if partitions[0] != day_col:
        raise ValueError(f"the first partition column must be the day column {day_col!r}")
    day_dir = {d: f"{day_col}={_escape(d)}" for d in days}
    before = _day_files(spark, base, day_dir)

    named = df.where(F.col(day_col).isin(days))
    (
        (named if in_order else named.hint("rebalance", *partitions))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(base)
    )

    kept = before & _day_files(spark, base, day_dir) if before else set()
    root = qualified(spark, base) + "/"
    by_dir = {v: k for k, v in day_dir.items()}
    stale_days = sorted({by_dir[f[len(root):].split("/", 1)[0]] for f in kept})
    if stale_days:
        staged = new_run_dir(spark, "replaced-days")
        write_partitioned(df.where(F.col(day_col).isin(stale_days)), staged, [day_col])

        def rewrite_day(d: str) -> None:
            day_rows = read_days(spark, staged, df.schema, [d], day_col).drop(day_col)
            writer = day_rows.hint("rebalance", *partitions[1:]) if len(partitions) > 1 else day_rows.hint("rebalance")
            # The whole day goes, whatever the session's own overwrite mode is.
            writer = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy(*partitions[1:]).parquet(f"{base.rstrip('/')}/{day_dir[d]}")

        with ThreadPoolExecutor(max_workers=max_parallel_days) as pool:
            list(pool.map(rewrite_day, stale_days))

    schema = T.StructType([T.StructField(day_col, T.StringType())] + [f for f in df.schema.fields if f.name not in partitions][:1])
    stored = read_days(spark, base, schema, days, day_col).groupBy(day_col).count().collect()
    counts = {d: 0 for d in days}
    counts.update({r[0]: r[1] for r in stored})
    return counts


def read_dataset(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """A whole partitioned dataset with an explicit schema; empty when it does not exist yet."""
    if not exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base)


def day_range(first: str, last: str) -> list[str]:
    """All ``yyyyMMdd`` day keys from ``first`` to ``last``, both included."""
    a = _dt.datetime.strptime(first, "%Y%m%d").date()
    b = _dt.datetime.strptime(last, "%Y%m%d").date()
    return [(a + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def read_days(
    spark: SparkSession,
    base: str,
    schema: T.StructType,
    days: Iterable[str],
    day_col: str = "dt",
) -> DataFrame:
    """Scan only the directories of ``days`` of a day-partitioned dataset.

    Only the named day directories are listed and read (``basePath`` keeps
    the day as a column, typed by ``schema``), so a short range of a long
    history touches no other files.
    """
    names = set(list_dirs(spark, base))
    paths = [f"{base.rstrip('/')}/{day_col}={_escape(d)}" for d in sorted(set(days)) if f"{day_col}={_escape(d)}" in names]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths)


def read_day_range(spark: SparkSession, base: str, schema: T.StructType, first: str, last: str, day_col: str = "dt") -> DataFrame:
    """Days ``first`` to ``last`` (both included) of a day-partitioned dataset."""
    names = list_dirs(spark, base)
    prefix = f"{day_col}="
    days = [n[len(prefix):] for n in names if n.startswith(prefix) and first <= n[len(prefix):] <= last]
    return read_days(spark, base, schema, days, day_col)


# -- the landing layout of raw slices --------------------------------------

def write_slice_landing(slices: DataFrame, base: str, tags: Sequence[str] = ("multiMovieYn", "repNationCd"), day_col: str = "dt") -> str:
    """Land raw slice rows the way each slice's writer does: under the day, then the slice's own tags.

    Rows with no tag go straight under ``dt=D/``; rows of a slice filtered on
    one tag go under ``dt=D/<tag>=V/``. Day and tags live only in the paths.
    """
    present = [F.col(t).isNotNull() for t in tags]
    combos: list[list[str]] = [[]] + [[t] for t in tags] + ([list(tags)] if len(tags) > 1 else [])
    for combo in combos:
        cond = F.lit(True)
        for t, p in zip(tags, present):
            cond = cond & (p if t in combo else ~p)
        part = slices.where(cond).drop(*[t for t in tags if t not in combo])
        write_partitioned(part, base, [day_col, *combo], mode="append")
    return base


def _unescape(text):
    """Undo one layer of percent-escaping; ``+`` stays a plus sign."""
    return F.url_decode(F.regexp_replace(text, r"\+", "%2B"))


def _path_value(path, key: str):
    """A partition value from a file's path: the path is a URI, and the value inside it is Hive-escaped."""
    hive = F.regexp_extract(_unescape(path), f"/{key}=([^/]*)/", 1)
    return F.when((hive == "") | (hive == DEFAULT_PARTITION), F.lit(None).cast("string")).otherwise(_unescape(hive))


def read_mixed_layout(spark: SparkSession, base: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Read a dataset whose sub-directories use different partition keys, with loose files beside them.

    Partition discovery would reject the mixed keys or skip loose files, so
    files are found recursively and each key is taken from the file's path
    (unescaped), null where the path lacks it.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name not in keys])
    df = spark.read.schema(data_schema).option("recursiveFileLookup", "true").parquet(base)
    path = F.col("_metadata.file_path")
    with_keys = df.withColumns({k: _path_value(path, k) for k in keys})
    return with_keys.select(*[f.name for f in schema.fields])


# -- versioned snapshots ---------------------------------------------------

def latest_snapshot_path(spark: SparkSession, base: str) -> str | None:
    """The newest complete version, looked for from the newest down."""
    versions = sorted(int(n[2:]) for n in list_dirs(spark, base) if n.startswith("v=") and n[2:].isdigit())
    paths = (f"{base.rstrip('/')}/v={v:06d}" for v in reversed(versions))
    return next((p for p in paths if exists(spark, f"{p}/_SUCCESS")), None)


def read_snapshot(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a snapshot table; an empty typed table when none exists."""
    path = latest_snapshot_path(spark, base)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_snapshot(spark: SparkSession, df: DataFrame, base: str) -> str:
    """Write ``df`` as the next version; the version being read is never overwritten."""
    existing = [int(n[2:]) for n in list_dirs(spark, base) if n.startswith("v=") and n[2:].isdigit()]
    nxt = (max(existing) + 1) if existing else 1
    path = f"{base.rstrip('/')}/v={nxt:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


# -- ledger ----------------------------------------------------------------

class Ledger:
    """Completion records (dataset, dt, n_rows, written_at, status): the latest of each dataset's days.

    Records are appended in small files. Once there are ``most`` of them, a new
    version of the latest records takes their place, so reading takes no longer
    however many steps have run. Version n holds all records but those in
    ``since=n`` and later. One run writes at a time; readers see whole versions.
    """

    def __init__(self, spark: SparkSession, base: str, most: int = 64):
        self.spark = spark
        self.base = base
        self.most = most

    def _version(self) -> int:
        path = latest_snapshot_path(self.spark, f"{self.base}/latest")
        return int(path.rsplit("=", 1)[-1]) if path else 0

    def read(self) -> DataFrame:
        """The latest record of each dataset's days."""
        version = self._version()
        rows = read_dataset(self.spark, f"{self.base}/since={version}", LEDGER)
        if version:
            rows = rows.union(self.spark.read.schema(LEDGER).parquet(f"{self.base}/latest/v={version:06d}"))
        last = rows.groupBy("dataset", "dt").agg(F.max(F.struct("written_at", "status", "n_rows")).alias("last"))
        return last.select("dataset", "dt", "last.n_rows", "last.written_at", "last.status")

    def _append(self, rows: DataFrame) -> None:
        version = self._version()
        path = f"{self.base}/since={version}"
        if len(data_files(self.spark, path)) >= self.most:
            write_snapshot(self.spark, self.read().coalesce(1), f"{self.base}/latest")
            path = f"{self.base}/since={self._version()}"
        rows.select(*[f.name for f in LEDGER.fields]).coalesce(1).write.mode("append").parquet(path)

    def start(self, dataset: str, days: Sequence[str]) -> None:
        """Mark ``days`` of ``dataset`` as being rewritten."""
        if not days:
            return
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [(dataset, d, 0, now, "started") for d in days]
        self._append(self.spark.createDataFrame(rows, LEDGER))

    def done(self, dataset: str, counts: dict[str, int]) -> None:
        """Record the days of ``dataset`` in ``counts`` as complete, with their row counts."""
        if not counts:
            return
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [(dataset, d, int(n), now, "done") for d, n in sorted(counts.items())]
        self._append(self.spark.createDataFrame(rows, LEDGER))

    def complete_days(self, dataset: str) -> DataFrame:
        """Days whose latest record for ``dataset`` is a completion."""
        rows = self.read().where(F.col("dataset") == dataset)
        latest = F.max(F.struct("written_at", (F.col("status") == "done").alias("is_done")))
        last = rows.groupBy("dt").agg(latest.alias("_l"))
        return last.where(F.col("_l.is_done")).select("dt")
