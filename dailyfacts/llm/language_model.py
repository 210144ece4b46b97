"""Interpolated modified Kneser-Ney word-pair model, and the log-probability of texts under it.

Counting: tasks count the word pairs of their texts and send them on as sorted
blocks, dealt out by a hash of the pair, so a frequent pair is one entry per task.
What arrives is added up and written as one sorted array file per shard; its sums
by first and by second word go on in the same way into the vocabulary's files.
Pairs are kept by half of each word's key. The few words that share a half are one
word to the pair model, which then splits their probability by how often each occurs.
Scoring: workers map these files into memory and search them for the distinct
pairs of a batch of texts at a time.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyfacts.llm import textarrays as ta
from dailyfacts.session import new_run_dir
from dailyfacts.tables import load

_START, _END = np.uint64(0x5AD3C0DE12345678), np.uint64(0xE0D0C0DE87654321)
_BLOCKS = "shard int, kind string, keys binary, counts binary"
#: Tokens whose pairs a task counts before it sends them on.
_TOGETHER = 4_000_000
_PAIR = np.dtype([("key", "<u8"), ("count", "<u8")])
#: Of the word itself: key and count. Of all words with its half key: their tokens, what comes before them, and what comes after once, twice or more often.
_WORD = np.dtype([(name, "<u8") for name in ("key", "count", "together", "before", "once", "twice", "more")])


class Model(NamedTuple):
    """``folder`` holds the shards' files; ``pair`` and ``word`` are the discounts for counts of 1, 2 and more."""

    folder: str
    shards: int
    pair: tuple[float, float, float]
    word: tuple[float, float, float]
    tokens: int
    words: int
    halves: int  # words as the pair model tells them apart
    pairs: int
    rest: float  # probability shared by all words, seen or not, in units of 1 / pairs


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-case words and one end, and where each text starts."""
    words = ta.split_words(texts, lower=True)
    return np.insert(ta.hash_words(words), words.first[1:], _END), words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and both as one key of 32 bits of either's hash."""
    before = np.r_[_START, tokens[:-1]]
    before[first[:-1]] = _START
    return before, before & np.uint64(0xFFFFFFFF00000000) | tokens >> np.uint64(32)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (ta.mixed(keys.astype(np.uint64)) % np.uint64(shards)).astype(np.int32)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def _blocks(kind: str, keys: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """The counts by shard; small ones take a byte each. Words are dealt out by the upper half of their hash."""
    place = _shard(keys >> np.uint64(32) if kind == "words" else keys, shards)
    for small in (True, False):
        own = np.flatnonzero((counts < 256) == small)
        own = own[np.argsort(place[own], kind="stable")]
        cuts = np.searchsorted(place[own], np.arange(shards + 1))
        rows = [(k, own[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        data = [[k for k, _ in rows], [kind] * len(rows), [keys[x].tobytes() for _, x in rows], [counts[x].astype("u1" if small else "<u8").tobytes() for _, x in rows]]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(data, (pa.int32(), pa.string(), pa.binary(), pa.binary()))], ["shard", "kind", "keys", "counts"])


_WIDTH = {"pairs": "<u8", "words": "<u8", "before": "<u4", "once": "<u4", "twice": "<u4", "more": "<u4"}


def _gathered(batches: Iterator[pa.RecordBatch]) -> dict[tuple[int, str], tuple[np.ndarray, np.ndarray]]:
    """All that arrived in a task, added up, by shard and kind."""
    held: dict[tuple[int, str], list] = {}
    for batch in batches:
        for shard, kind, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            keys = np.frombuffer(keys, _WIDTH[kind])
            held.setdefault((shard, kind), []).append((keys, np.frombuffer(counts, "u1" if len(counts) == len(keys) else "<u8")))
    return {k: _added(np.concatenate([x for x, _ in held[k]]), np.concatenate([n.astype(np.int64) for _, n in held[k]])) for k in sorted(held)}


def _write(folder: str, name: str, data: np.ndarray) -> None:
    """Write a file whole or not at all, so that a repeated task does no harm."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(data.tobytes())
    files.move(part, f"{path}/{name}")


@cache
def _mapped(folder: str, name: str, kind: np.dtype) -> np.ndarray:
    """A shard's file as an array in memory; from a remote store by way of a temporary copy without a name."""
    files, path = fs.FileSystem.from_uri(folder)
    info = files.get_file_info(f"{path}/{name}")
    if info.size in (None, 0):
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(info.path, kind, "r")
    with tempfile.TemporaryFile() as copy, files.open_input_stream(info.path) as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, kind, "r")


def train(docs: DataFrame) -> Model:
    """Count all texts of ``docs`` and write the model under the shared folder. Null texts count as empty."""
    spark = docs.sparkSession
    folder, shards = new_run_dir(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in ta.portions(batches, "text"):
            tokens, first = _tokens(batch["text"])
            if kind == "pairs":
                held.append(_pairs(tokens, first)[1])
            else:
                held += [tokens, np.full(batch.num_rows, _START)]
            size += len(tokens)
            if size > _TOGETHER:
                yield from _blocks(kind, *np.unique(np.concatenate(held), return_counts=True), shards)
                held, size = [], 0
        if held:
            yield from _blocks(kind, *np.unique(np.concatenate(held), return_counts=True), shards)

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, _), (keys, counts) in _gathered(batches).items():
            out = np.empty(len(keys), _PAIR)
            out["key"], out["count"] = keys, counts
            _write(folder, f"pairs-{shard}", out)
            first, second = (keys >> np.uint64(32)).astype("<u4"), keys.astype("<u4")
            yield from _blocks("before", *np.unique(second, return_counts=True), shards)
            for kind, own in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
                yield from _blocks(kind, *np.unique(first[own], return_counts=True), shards)
            yield _sums({f"pair{n}": int((counts == n).sum()) for n in (1, 2, 3, 4)})

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, int] = {}
        gathered = _gathered(b.filter(pc.greater_equal(b["shard"], 0)) for b in _aside(batches, sums))
        for shard in sorted({k for k, _ in gathered}):
            keys, counts = gathered.get((shard, "words"), (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            out = np.zeros(len(keys), _WORD)
            out["key"], out["count"] = keys, counts
            lead = np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=np.uint64(2**33)))  # the first word of each half key
            out["together"] = np.repeat(np.add.reduceat(counts, lead) if len(lead) else counts, np.diff(lead, append=len(keys)))
            for kind in ("before", "once", "twice", "more"):
                if (shard, kind) in gathered and len(keys):
                    own, n = gathered[shard, kind]
                    at = np.minimum(np.searchsorted(own, (keys >> np.uint64(32)).astype("<u4")), len(own) - 1)
                    out[kind] = np.where(own[at] == keys >> np.uint64(32), n[at], 0)
            _write(folder, f"words-{shard}", out)
            real, lead = out[out["key"] != _START], out[lead][out["before"][lead] > 0]
            more = {"tokens": real["count"].sum(), "words": len(real), "halves": len(lead), "pairs": lead["before"].sum()}
            for name, n in (more | {f"word{n}": (lead["before"] == n).sum() for n in (1, 2, 3, 4)}).items():
                sums[name] = sums.get(name, 0) + int(n)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.int64())], ["name", "n"])

    texts = docs.select("text")
    pairs = texts.mapInArrow(lambda b: count(b, "pairs"), _BLOCKS).repartition(shards, "shard").mapInArrow(write_pairs, _BLOCKS)
    words = texts.mapInArrow(lambda b: count(b, "words"), _BLOCKS)
    sums = pairs.union(words).repartition(shards, "shard").mapInArrow(write_words, "name string, n long")
    total = {"tokens": 0, "words": 0, "halves": 0, "pairs": 0} | dict(sums.groupBy("name").sum("n").collect())
    pair, word = (_discounts([total.get(f"{k}{n}", 0) for n in (1, 2, 3, 4)]) for k in ("pair", "word"))
    many = total["halves"] - total.get("word1", 0) - total.get("word2", 0)
    rest = word[0] * total.get("word1", 0) + word[1] * total.get("word2", 0) + word[2] * many
    return Model(folder, shards, pair, word, total["tokens"], total["words"], total["halves"], total["pairs"], rest)


def _sums(named: dict[str, int]) -> pa.RecordBatch:
    """Plain numbers on their way through the shuffle, marked by a negative shard."""
    data = [[-1] * len(named), list(named), [b""] * len(named), [np.int64(n).tobytes() for n in named.values()]]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(data, (pa.int32(), pa.string(), pa.binary(), pa.binary()))], ["shard", "kind", "keys", "counts"])


def _aside(batches: Iterator[pa.RecordBatch], sums: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.filter(pc.less(batch["shard"], 0)).to_pylist():
            sums[row["kind"]] = sums.get(row["kind"], 0) + int(np.frombuffer(row["counts"], np.int64)[0])
        yield batch


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """What modified Kneser-Ney smoothing takes off counts of 1, 2 and more, from how many have counts of 1 to 4."""
    if not all(n):
        return 0.5, 0.75, 0.9
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 0.95) for k in range(3))


def _look_up(keys: np.ndarray, model: Model, name: str, kind: np.dtype) -> np.ndarray:
    """The model's rows for these keys; all zero where it has none."""
    distinct, place = np.unique(keys, return_inverse=True)
    shard = _shard(distinct >> np.uint64(32) if name == "words" else distinct, model.shards)
    order = np.argsort(shard, kind="stable")
    cuts, found = np.searchsorted(shard[order], np.arange(model.shards + 1)), np.zeros(len(distinct), kind)
    for k in range(model.shards):
        own, rows = order[cuts[k] : cuts[k + 1]], _mapped(model.folder, f"{name}-{k}", kind)
        if len(own) and len(rows):
            at = np.minimum(np.searchsorted(rows["key"], distinct[own]), len(rows) - 1)
            here = rows["key"][at] == distinct[own]
            found[own[here]] = rows[at[here]]
    return found[place]


def _taken(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def probabilities(tokens: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The model's probability of each token after the one before it, and the token's count in training."""
    before, keys = _pairs(tokens, first)
    word, context, count = _look_up(tokens, model, "words", _WORD), _look_up(before, model, "words", _WORD), _look_up(keys, model, "pairs", _PAIR)["count"]
    seen = word["count"] > 0
    count = np.where(seen & (context["count"] > 0), count, 0)
    alone = np.where(seen, word["before"] - _taken(word["before"], model.word), 0)
    alone = (alone + model.rest / (model.halves + 1)) / model.pairs if model.pairs else np.ones(len(tokens))
    spare = context["once"] * model.pair[0] + context["twice"] * model.pair[1] + context["more"] * model.pair[2]
    after = np.where(context["count"] > 0, (count - _taken(count, model.pair) + spare * alone) / np.maximum(context["together"], 1), alone)
    return after * np.where(seen, word["count"] / np.maximum(word["together"], 1), 1.0), word["count"]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (under smoothed word counts alone) and
    score (under the model). A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, "text"):
            tokens, first = _tokens(batch["text"])
            found, count = probabilities(tokens, first, model)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            add = lambda x: np.add.reduceat(x, first[:-1]) if len(tokens) else x
            columns = [batch["doc_id"], np.diff(first), add((count > 0).astype(np.int64)), np.full(batch.num_rows, model.tokens), add(base), add(np.log10(found))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document under a model of four fifths of them; the others are held out."""
    docs = load(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score(docs, train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
