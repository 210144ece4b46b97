"""Hourly CSV landing files: parsing with quarantine, and Parquet partitioned by local hour.

Files land at ``YYYY/MM/DD/HH/<name>.csv`` in local time. Line 1 is the
header, and its names give the column positions (files differ in column
order and may add columns). Parsing works on lines, so every line can be
accepted or quarantined with a reason:

* one trailing carriage return is dropped from every line, and a byte-order
  mark from the start of line 1;
* a line is rejected as ``empty`` (no characters), ``header`` (equal to the
  header text) or ``width`` (a field count other than the header's);
* fields are split on commas outside double quotes; a quoted field loses its
  enclosing quotes; other text is kept exactly, spaces included;
* integer columns take base-10 integer text, else null (``12.0``, ``n/a``, ``""``).

Each line finds its file's header through a join on the file path, so a
large file is not gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts.sources import storage

HOUR_PARTS = ("year", "month", "day", "hour")
PATH_HOUR = r"(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$"
FILE_HEADER = "file header"
FIELD = r',((?:"[^"]*+(?:"|$)|[^,"]++)*+)'  # possessive: a long field takes no stack


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and the byte-order mark of line 1."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """Fields of a CSV line, split on commas outside double quotes (quotes kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """A field without its enclosing double quotes, if it has them."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def hour_columns(file_path: Column) -> dict[str, Column]:
    """Local year, month, day, hour and the ten-digit hour key from a landing path."""
    parts = {name: F.regexp_extract(file_path, PATH_HOUR, i + 1) for i, name in enumerate(HOUR_PARTS)}
    parts["hour_key"] = F.concat(*[parts[p] for p in HOUR_PARTS])
    return parts


def attach_headers(lines: DataFrame) -> DataFrame:
    """Cleaned body lines (``text``) with their file's ``header`` text, joined on the file path.

    Input columns: ``file_path``, ``line_no``, ``line``.
    """
    clean = lines.select("file_path", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("text"))
    headers = clean.where(F.col("line_no") == 1).select(F.col("file_path").alias("_hp"), F.col("text").alias("header"))
    body = clean.where(F.col("line_no") != 1)
    return body.join(headers, body["file_path"] == headers["_hp"], "left").drop("_hp")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line but the header of each file, with its fields, the header and a ``reason`` when rejected.

    Input columns: ``file_path``, ``line_no``, ``line``.
    """
    return classify_headed(attach_headers(lines))


def classify_headed(joined: DataFrame) -> DataFrame:
    """Classify cleaned lines that carry their file's ``header`` text."""
    joined = joined.withColumn("header_fields", F.transform(split_fields(F.col("header")), unquote))
    fields = split_fields(F.col("text"))
    reason = (
        F.when(F.length("text") == 0, F.lit("empty"))
        .when(F.col("text") == F.col("header"), F.lit("header"))
        .when(F.col("header").isNull() | (F.size(fields) != F.size("header_fields")), F.lit("width"))
    )
    return joined.withColumn("fields", fields).withColumn("reason", reason)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every line that is not a usable data row, with its reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")


def _field(name: str, fields: Column, header_fields: Column) -> Column:
    pos = F.array_position(header_fields, F.lit(name))
    return F.when(pos > 0, unquote(F.try_element_at(fields, pos.cast("int"))))


def parse_lines(lines: DataFrame, integer_columns: Sequence[str] = ("id", "value"), text_columns: Sequence[str] = ("name",)) -> DataFrame:
    """One typed row per accepted line: ``file_path``, ``line_no``, ``hour_key`` and the named columns."""
    return typed_rows(classify_lines(lines), integer_columns, text_columns)


def typed_rows(classified: DataFrame, integer_columns: Sequence[str] = ("id", "value"), text_columns: Sequence[str] = ("name",)) -> DataFrame:
    """Typed rows of the accepted lines of :func:`classify_headed`."""
    return typed_lines(classified.where(F.col("reason").isNull()), integer_columns, text_columns).drop("reason")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line of each file: accepted ones typed, others empty with their ``reason``, :data:`FILE_HEADER` for the first."""
    parsed = typed_lines(classify_lines(lines))
    first = lines.where("line_no = 1").select("file_path", "line_no", hour_columns(F.col("file_path"))["hour_key"].alias("hour_key"), F.lit(FILE_HEADER).alias("reason"))
    return parsed.unionByName(first, allowMissingColumns=True)


def typed_lines(classified: DataFrame, integer_columns: Sequence[str] = ("id", "value"), text_columns: Sequence[str] = ("name",)) -> DataFrame:
    """The lines of :func:`classify_headed` with their ``reason`` and typed fields, which are null in rejected ones."""
    ok = F.col("reason").isNull()
    values = {c: _integer(_field(c, F.col("fields"), F.col("header_fields"))) for c in integer_columns}
    values.update({c: _field(c, F.col("fields"), F.col("header_fields")) for c in text_columns})
    ordered = [c for c in ("id", "name", "value") if c in values] + [c for c in values if c not in ("id", "name", "value")]
    return classified.select(
        "file_path",
        "line_no",
        hour_columns(F.col("file_path"))["hour_key"].alias("hour_key"),
        *[F.when(ok, values[c]).alias(c) for c in ordered],
        "reason",
    )


def with_hour_partitions(rows: DataFrame, path_col: str = "file_path") -> DataFrame:
    parts = hour_columns(F.col(path_col))
    return rows.withColumns({p: parts[p] for p in HOUR_PARTS})


def write_hourly(spark: SparkSession, rows: DataFrame, base: str) -> str:
    """Write rows under zero-padded local ``year/month/day/hour`` partitions; a rewritten hour replaces only that hour."""
    (
        rows.hint("rebalance", *HOUR_PARTS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*HOUR_PARTS)
        .parquet(base)
    )
    return base


def read_csv_lines(spark: SparkSession, root: str, paths: Sequence[str] | None = None) -> DataFrame:
    """Lines of CSV files under ``root`` as (``file_path`` relative to ``root``, ``line_no``, ``line``).

    A large file is read by several tasks, each from its own block of it. Row
    ids ascend within a block, so a line's number is its distance from the
    block's first line plus the lines of the blocks before. A final newline ends
    the last line rather than starting an empty one.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    df = reader.text(list(paths) if paths else root, lineSep="\n")
    rel = storage.relative_path(spark, F.col("_metadata.file_path"), root)
    lines = df.select(
        rel.alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return lines.join(blocks, ["file_path", "_block"]).select("file_path", number.cast("int").alias("line_no"), "line")


def save_day(
    spark: SparkSession,
    source_root: str,
    ds: str,
    out_base: str,
    schema: T.StructType,
    fmt: str = "csv",
    options: dict | None = None,
) -> str:
    """Save one local day (``ds`` = ``yyyy-MM-dd``) of the hourly source as Parquet under ``out_base/ds=<ds>``.

    CSV is read line by line with the header-aware parser above and typed by
    ``schema``; other formats are read with ``schema`` and ``options``. A rerun
    replaces the day only; a missing input day raises.
    """
    y, m, d = ds.split("-")
    day_path = f"{source_root.rstrip('/')}/{y}/{m}/{d}"
    if not storage.exists(spark, day_path):
        raise FileNotFoundError(f"no input for local day {ds}: {day_path}")
    if fmt == "csv":
        lines = read_csv_lines(spark, source_root, [day_path])
        ints = [f.name for f in schema.fields if isinstance(f.dataType, (T.LongType, T.IntegerType))]
        texts = [f.name for f in schema.fields if f.name not in ints]
        rows = parse_lines(lines, ints, texts).drop("hour_key")
        rows = rows.select("file_path", "line_no", *[F.col(f.name).cast(f.dataType) for f in schema.fields])
    else:
        rows = spark.read.format(fmt).schema(schema).options(**(options or {})).load(day_path)
    out = f"{out_base.rstrip('/')}/ds={ds}"
    rows.write.mode("overwrite").parquet(out)
    return out
