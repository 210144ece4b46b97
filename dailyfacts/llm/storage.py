"""Intermediate tables of a run, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyfacts.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    What follows starts from the files, so a lost executor costs only its own
    tasks and nothing is computed twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pack(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and one column ``others`` with the rest, so that no other name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(True).alias("packed")).alias("others"))


def unpack(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``pack`` put away, in their old order."""
    return packed.select(*(c if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns))
