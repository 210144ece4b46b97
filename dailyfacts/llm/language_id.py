"""The language of web pages, from all that speaks for it: text, declared language, address and host.

The text's likelihood under each language comes from character runs counted over
labelled documents. It alone gives each page a first guess. The guesses are then
summed up by declared language, address suffix, domain and host: how often pages
of a language declare this, end in that, or live on this host. A host's shares
are smoothed towards its domain's, and those towards all pages'; a page's own
guess is left out of them. The logarithms of all four are added.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyfacts.llm import textarrays as ta
from dailyfacts.llm.storage import stored
from dailyfacts.tables import load

BUCKETS = 1 << 15
#: Neighbouring runs say much the same; a text counts as this many independent ones at most.
MOST_RUNS = 30
#: Pages' worth of the wider group's shares added to a narrower group's.
SMOOTHING = 2.0

_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.IGNORECASE | re.DOTALL)
_DECLARED = r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)"
_RESULT = "page_id long, lang string, confidence double, text_lang string, declared string"


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for each run of three bytes, and which text it's in."""
    data, offsets = ta.text_bytes(texts)
    data = ta.LOWER[data].astype(np.uint32)
    data[data < 0x41] = 0x20
    run = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    place = np.arange(len(run))
    text = np.searchsorted(offsets, place, "right") - 1
    inside = place + 3 <= offsets[text + 1]
    return (run[inside] * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64), text[inside]


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (text, lang), and the log-probability of each bucket in each of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in ta.portions(batches, "text"):
            runs, text = _runs(batch["text"])
            names, lang = np.unique(np.array(batch["lang"].to_pylist(), str), return_inverse=True)
            found = np.bincount(lang[text] * BUCKETS + runs, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names.tolist(), found):
                seen[name] = seen.get(name, 0) + row
        for name, row in seen.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())], ["lang", "bucket", "n"])

    counted = docs.where("lang is not null and text is not null").select("text", "lang").mapInArrow(count, "lang string, bucket int, n long")
    found = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    table[[langs.index(x) for x in found["lang"]], found["bucket"]] += found["n"]
    return langs, np.log(table / table.sum(1, keepdims=True))


def _read(pages: DataFrame, table: np.ndarray) -> DataFrame:
    """page_id, declared language, host, domain, suffix, and the log-likelihood of the page's text by language."""
    shared = pages.sparkSession.sparkContext.broadcast(table.astype(np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in ta.portions(batches, "html"):
            texts = pa.array([html.unescape(_HIDDEN.sub(" ", x or "")) for x in batch["html"].to_pylist()], pa.string())
            runs, text = _runs(texts)
            many = np.maximum(np.bincount(text, minlength=len(texts)), 1)
            likely = np.stack([np.bincount(text, row[runs], len(texts)) for row in table], 1) * (np.minimum(many, MOST_RUNS) / many)[:, None]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in ("page_id", "declared", "host")), _lists(likely), _lists(_shares(likely))], ["page_id", "declared", "host", "likely", "guess"])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    found = pages.select("page_id", F.lower(F.regexp_extract("html", _DECLARED, 1)).alias("declared"), host.alias("host"), "html")
    found = found.mapInArrow(weigh, "page_id long, declared string, host string, likely array<double>, guess array<double>")
    name = F.coalesce("host", F.lit(""))
    return found.select("page_id", F.coalesce("declared", F.lit("")).alias("declared"), name.alias("host"), F.substring_index(name, ".", -2).alias("domain"), F.substring_index(name, ".", -1).alias("suffix"), "likely", "guess")


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities of each row, in proportion to the exponentials."""
    powers = np.exp(logs - logs.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), pa.float64()))


def _sums(pages: DataFrame, key: str, langs: int) -> DataFrame:
    """The guesses of all pages with the same key, added up by language."""
    return pages.groupBy(key).agg(F.array(*(F.sum(F.col("guess")[k]) for k in range(langs))).alias(f"by_{key}"))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The likeliest language of each page of ``pages`` (page_id, url, html), learned from ``docs`` (text, lang).

    Returns page_id, lang, confidence (its probability), text_lang (by the text
    alone) and declared (null where the page says nothing). Null or empty pages
    are judged by their address, null addresses by the text. Without labelled
    texts lang is null.
    """
    langs, table = learn(docs)
    if not langs:
        return pages.select("page_id").withColumns({c: F.lit(None).cast("double" if c == "confidence" else "string") for c in ("lang", "confidence", "text_lang", "declared")})
    read = stored(_read(pages, table), "page-evidence")
    total = read.agg(*(F.sum(F.col("guess")[k]) for k in range(len(langs)))).first()
    total = np.array([x or 0.0 for x in total]) + 1 / len(langs)
    joined = read
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(stored(_sums(read, key, len(langs)), f"pages-by-{key}"), key)
    evidence = joined.select("page_id", "declared", "likely", "guess", "by_declared", "by_suffix", "by_domain", "by_host")
    return evidence.mapInArrow(lambda b: _fuse(b, langs, total), _RESULT)


def _fuse(batches: Iterator[pa.RecordBatch], langs: list[str], total: np.ndarray) -> Iterator[pa.RecordBatch]:
    names, overall = np.array(langs), total / total.sum()
    for batch in batches:
        rows = {k: batch[k].flatten().to_numpy().reshape(-1, len(langs)) for k in batch.schema.names[2:]}
        others = {k: np.maximum(rows[k] - rows["guess"], 0) for k in rows if k.startswith("by_")}
        prior = overall
        for key in ("by_domain", "by_host"):  # shares, from the widest group to the narrowest
            prior = others[key] + SMOOTHING * prior
            prior = prior / prior.sum(1, keepdims=True)
        logs = rows["likely"] + np.log(prior)
        for key in ("by_declared", "by_suffix"):  # how often pages of a language have this page's value
            logs = logs + np.log((others[key] + SMOOTHING * overall) / (total + SMOOTHING))
        fused = _shares(logs)
        declared = pa.array([x or None for x in batch["declared"].to_pylist()], pa.string())
        columns = [batch["page_id"], pa.array(names[fused.argmax(1)].tolist(), pa.string()), pa.array(fused.max(1, initial=0)), pa.array(names[rows["guess"].argmax(1)].tolist(), pa.string()), declared]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "lang", "confidence", "text_lang", "declared"])


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every page, learned from all labelled documents."""
    return identify(load(spark, sf_dir, "pages"), load(spark, sf_dir, "documents"))
