"""The hourly job: load landed CSV files as Parquet and keep each local hour's totals.

Every line of a file is stored, the rejected ones and its header with a
reason. So each file has rows, and loading it again replaces all it had.

A file's share of its hour is kept apart from the others': one row per id that
it holds, with the lines, values and their sum and the id's latest line, and one
for everything without an id. Shares add up, and ids that several files hold are counted once. A late
file adds its own share; nothing else of the hour is read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts import schemas
from dailyfacts.session import new_run_dir
from dailyfacts.sources import hourly, storage

#: Folders of the stored lines and shares: the local hour, then the landed file.
PARTS = (*hourly.HOUR_PARTS, "file")
LINES = T.StructType([*schemas.HOURLY_ROWS, T.StructField("reason", T.StringType())])
SHARES = T.StructType(
    [T.StructField("hour_key", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in ("id", "lines", "rejected", "filled")]
    + [T.StructField("sum", T.DecimalType(38, 0))]
    + [T.StructField("latest", T.StructType([f for f in schemas.HOURLY_ROWS if f.name in ("file_path", "line_no")] + [f for f in schemas.HOURLY_ROWS if f.name in ("name", "value")]))]
)


def load_files(spark: SparkSession, lines: DataFrame, base: str) -> None:
    """Load whole files, given by their lines (``file_path``, ``line_no``, ``line``), into ``base``.

    Each line is parsed once. Files that were loaded before are replaced;
    others, of the same hour too, stay as they are.
    """
    folder = new_run_dir(spark, "parsed-lines")
    hourly.parsed_lines(lines).write.parquet(folder)
    parsed = spark.read.schema(LINES).parquet(folder)
    parsed = hourly.with_hour_partitions(parsed).withColumn("file", F.regexp_extract("file_path", "[^/]*$", 0))
    accepted = F.col("reason").isNull()
    shares = parsed.groupBy("hour_key", "id", *PARTS).agg(
        F.count(F.when(accepted, 1)).alias("lines"),
        F.count(F.when(~accepted & (F.col("reason") != hourly.FILE_HEADER), 1)).alias("rejected"),
        F.count("value").alias("filled"),
        F.sum(F.col("value").cast("decimal(38,0)")).cast("decimal(38,0)").alias("sum"),
        F.max(F.when(accepted & F.col("id").isNotNull(), F.struct("file_path", "line_no", "name", "value"))).alias("latest"),
    )
    for name, rows in (("lines", parsed), ("shares", shares)):
        writer = rows.hint("rebalance", *PARTS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*PARTS).parquet(f"{base}/{name}")


def accepted_rows(spark: SparkSession, base: str) -> DataFrame:
    """The typed rows of all loaded files."""
    return storage.read_dataset(spark, f"{base}/lines", LINES).where("reason is null").select(*schemas.HOURLY_ROWS.fieldNames())


def totals(spark: SparkSession, base: str) -> DataFrame:
    """Each hour that has a file: accepted and rejected lines, distinct ids, lines with a value and their sum.

    The sum is null where no line has a value, or where it doesn't fit a long.
    """
    return storage.read_dataset(spark, f"{base}/shares", SHARES).groupBy("hour_key").agg(
        F.sum("lines").alias("rows"),
        F.sum("rejected").alias("rejected"),
        F.count_distinct("id").alias("ids"),
        F.sum("filled").alias("filled"),
        F.sum("sum").try_cast("bigint").alias("total"),
    )


def current_records(spark: SparkSession, base: str) -> DataFrame:
    """Each id's latest line over all loaded files: of the latest hour, then the last file by name, then the last line.

    ``first_hour`` and ``hours`` tell when the id was first sent and in how many hours.
    """
    shares = storage.read_dataset(spark, f"{base}/shares", SHARES).where("id is not null")
    found = shares.groupBy("id").agg(
        F.max(F.struct("hour_key", "latest.*")).alias("last"),
        F.min("hour_key").alias("first_hour"),
        F.count_distinct("hour_key").alias("hours"),
    )
    return found.select("id", "last.name", "last.value", "last.hour_key", "last.file_path", "last.line_no", "first_hour", "hours")
