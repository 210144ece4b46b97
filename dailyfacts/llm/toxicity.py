"""Toxicity of texts from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs that stand for letters inside a word become plain letters, and
everything between words becomes one space. The lexicon holds words and word
beginnings, learned with their weights from labelled texts, and phrases in which
a term is harmless. The weights found in a text are divided by its length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dailyfacts.llm import textarrays as ta
from dailyfacts.llm.storage import stored
from dailyfacts.tables import load

#: Labelled texts to learn from at most; which ones depends on a hash of their id.
SAMPLE = 10_000
THRESHOLD = 0.3
#: Words added to a text's length, so that one word doesn't decide a short text.
SPARE_WORDS = 100
SHORTEST, LONGEST = 3, 14
LEAST_EVIDENCE = 12.0
LARGEST_WEIGHT = 4.0

# Cyrillic and Greek letters that look like Latin ones, then what they look like.
_LOOKALIKES = str.maketrans("авеікмнорстухѕјοαενρτυικ", "abeikmhopctyxsjoaevptuik", "­​‌‍⁠﻿")
_FOREIGN = frozenset(map(chr, _LOOKALIKES))
# Digits and signs that stand for letters inside a word, then the letters.
_STAND_INS = str.maketrans("013457@$!", "oieastasi")
# Such signs after a letter and before one, or at a word's beginning. The first sign stands in front, as this finds places fast.
_DISGUISED = re.compile(r"[0-9@$!](?:(?<=[^\W\d_].)[0-9@$!]*(?=[^\W\d_])|(?<!\w.)(?<!!)[0-9@$]*(?=[^\W\d_]{2}))")


class Lexicon(NamedTuple):
    """Terms with weights (those of harmless phrases are negative), and the logistic curve over weight by length."""

    terms: dict[str, float]
    slope: float
    offset: float


def fold(text: str | None) -> str:
    """Plain lower-case words between single spaces, with a space at both ends; null is one space."""
    text = unicodedata.normalize("NFKC", text or "").lower()
    letters = set(text)
    for letter in letters & _FOREIGN:
        text = text.replace(letter, letter.translate(_LOOKALIKES))
    text = _DISGUISED.sub(lambda m: m[0].translate(_STAND_INS), text)
    for letter in letters:
        if not letter.isalnum():
            text = text.replace(letter, " ")
    return f" {' '.join(text.split())} "


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """A lexicon from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    Rows without an id, text or label teach nothing. With labels of one kind only,
    the lexicon is empty and every score is that kind's share.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.select("text", "toxic").distinct(), "toxicity-sample")
    totals = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, 0.0, 20.0 if toxic else -20.0)
    counted = _counts(texts, _beginnings)
    evidence = _evidence(F.col("n1"), F.col("n0"), toxic, clean)
    found = counted.where(F.col("n1") / toxic > 3 * F.col("n0") / clean).withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    terms: dict[str, float] = {}
    for row in sorted(found.collect(), key=lambda r: (-round(r.evidence, 6), -len(r.term), r.term)):
        if not any(row.term.startswith(t) or t.startswith(row.term) for t in terms):
            terms[row.term] = min(LARGEST_WEIGHT, math.log((row.n1 + 0.5) * (clean + 1) / ((row.n0 + 0.5) * (toxic + 1))))
    harmless = _counts(texts, lambda text: _phrases(text, terms)).where(F.col("n0") >= 3).where(F.col("n0") / clean > F.col("n1") / toxic)
    for row in harmless.collect():
        term = next(t for t in terms if t in row.term)
        terms[row.term] = -terms[term]
    density = texts.select("toxic", "text").mapInArrow(lambda batches: _densities(batches, terms), "toxic int, density double").toPandas()
    return Lexicon(terms, *_logistic(density["density"].to_numpy(), density["toxic"].to_numpy()))


def _evidence(n1, n0, toxic: int, clean: int):
    """Twice the log-likelihood ratio of a term's spread over both kinds of text against an even one."""
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    share = (n1 + n0) / (toxic + clean)
    return 2 * (part(n1, share * toxic) + part(n0, share * clean) + part(toxic - n1, (1 - share) * toxic) + part(clean - n0, (1 - share) * clean))


def _beginnings(text: str) -> set[str]:
    found = set()
    for word in set(text.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    return found


def _phrases(text: str, terms: dict[str, float]) -> set[str]:
    """Each word that a term fits, together with the word before it or after it."""
    words = text.split()
    fitting = {w for w in set(words) if f" {w} " in terms or any(f" {w[:n]}" in terms for n in range(SHORTEST, min(len(w), LONGEST) + 1))}
    found = set()
    for at, word in enumerate(words):
        if word in fitting:
            found.update(f" {' '.join(words[a:b])} " for a, b in ((at - 1, at + 1), (at, at + 2)) if a >= 0 and b <= len(words))
    return found


def _counts(texts: DataFrame, features) -> DataFrame:
    """In how many toxic (n1) and clean (n0) texts each feature is found."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[toxic].update(features(fold(text)))
        terms = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))], ["term", "n1", "n0"])

    return texts.mapInArrow(count, "term string, n1 long, n0 long").groupBy("term").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))


def _automaton(terms: dict[str, float]) -> ahocorasick.Automaton:
    """Finds each term with its weight, and each harmless phrase with 0 and how far from its end its own term ends."""
    automaton = ahocorasick.Automaton()
    for text, weight in terms.items():
        if weight > 0:
            automaton.add_word(text, (weight, 0))
        else:
            own = next(t for t in terms if terms[t] > 0 and t in text)
            automaton.add_word(text, (0.0, len(text) - text.index(own) - len(own)))
    automaton.make_automaton()
    return automaton


def _density(text: str | None, automaton: ahocorasick.Automaton) -> float:
    folded = fold(text)
    matches = list(automaton.iter(folded)) if len(automaton) else []
    excused = {end - back for end, (weight, back) in matches if not weight}
    found = sum(weight for end, (weight, _) in matches if end not in excused)
    return found / (max(0, folded.count(" ") - 1) + SPARE_WORDS) * SPARE_WORDS


def _densities(batches: Iterator[pa.RecordBatch], terms: dict[str, float]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(terms)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array([_density(x, automaton) for x in batch["text"].to_pylist()], pa.float64())], ["toxic", "density"])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, held back a little from extremes."""
    rows, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, rows.T @ (y - p) - 0.1 * w)
        w += step
        if abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def with_scores(docs: DataFrame, lexicon: Lexicon, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of its column text, from 0 to 1, in a new last column; null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value.terms)
        for batch in ta.portions(batches, "text"):
            x = np.array([_density(t, automaton) for t in batch["text"].to_pylist()], float)
            scores = 1 / (1 + np.exp(-np.clip(shared.value.slope * x + shared.value.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(name, DoubleType())]))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _learned(spark: SparkSession, sf_dir: str) -> Lexicon:
    return learn(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels").where(~_held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the others are held out."""
    scored = with_scores(load(spark, sf_dir, "documents").select("doc_id", "text"), _learned(spark, sf_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score below the threshold, unchanged."""
    name = "score"
    while name in docs.columns:
        name += "_"
    return with_scores(docs, _learned(spark, sf_dir), name).where(F.col(name) < THRESHOLD).select(docs.columns)
