"""Prepare a corpus for training a language model, from raw documents to token ids.

Each stage takes (spark, docs, tables folder) and works on all that the one
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailyfacts.llm.decontamination import drop_contaminated
from dailyfacts.llm.pieces import encode_kept
from dailyfacts.llm.simhash import keep_one_of_each_group
from dailyfacts.llm.storage import stored
from dailyfacts.llm.substring_dedup import drop_repeated_passages
from dailyfacts.llm.toxicity import drop_toxic
from dailyfacts.tables import load

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
