"""Remove byte strings that stand anywhere else in the corpus, found through suffix arrays.

Equal strings of ``length`` bytes have the same sample: the least hash of the
shorter runs in them. So each text is cut into stretches, the strings with one
sample. A stretch that is there twice is repeated as a whole. Different ones with
the same sample are cut further, into parts whose strings share all but a few
bytes. The suffixes of such parts are sorted together: strings that repeat are then
next to each other. Each task adds up its own, and equal strings of all tasks meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyfacts.llm import textarrays as ta
from dailyfacts.llm.codebook import spread
from dailyfacts.llm.storage import stored
from dailyfacts.llm.suffix_order import suffix_order
from dailyfacts.tables import load

LENGTH = 200
SAMPLE = 40
#: Text looked at together; every byte takes several long numbers.
_AT_ONCE = 1 << 20
#: Strings of a stretch that share a core at most.
_STEP = 16
#: Stands for bytes that the sorted texts share; UTF-8 has no such byte.
_CORE = 0xFF


def _index(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in ta.portions(batches, "text", _AT_ONCE):
        data, first = ta.text_bytes(batch["text"])
        values = data.astype(np.uint64) + np.uint64(1)
        runs = ta.hash_runs(values, SAMPLE)
        least = ta.least_places(runs, length - SAMPLE + 1)
        start = np.flatnonzero(ta.starts_within(first, length)[: len(least)])
        least = least[start]
        new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)][: len(start)])
        start, count, place = start[new], np.diff(np.r_[new, len(start)]), least[new]
        shape = (place - start).astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)
        stretch = ta.mixed(ta.hash_stretches(values, start, start + count + length - 1) ^ ta.mixed(shape))
        own = np.searchsorted(first, start, "right") - 1
        columns = [pa.array(runs[place].view(np.int64)), pa.array(stretch.view(np.int64)), batch["doc_id"].take(pa.array(own)), pa.array(start - first[own], pa.int32()), pa.array(count, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["sample", "stretch", "doc_id", "start", "count"])


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches named in the column ``open``, cut into parts whose strings all hold the same core.

    Equal strings have their sample at the same place. So stretches are cut where
    that place is a multiple of ``_STEP``. ``rest`` is the part's text with one
    letter for the core: its strings of ``_STEP`` bytes stand for those of ``length``.
    """
    inner = length + 1 - _STEP
    for batch in ta.portions(batches, "text", _AT_ONCE):
        text, offsets = ta.text_bytes(batch["text"])
        lists = batch["open"]
        own = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        sample, begin, many, single = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
        size, sample = many.astype(np.int64) + length - 1, sample.view(np.uint64)
        data, first = text[spread(begin + offsets[own], size)], np.r_[0, np.cumsum(size)]
        values = data.astype(np.uint64) + np.uint64(1)
        runs = ta.hash_runs(values, SAMPLE)
        fits = np.flatnonzero(runs == np.repeat(sample, size)[: len(runs)])
        place = fits[np.searchsorted(fits, first[:-1])]

        high = place - first[:-1]
        low = high - (size - length)
        parts = high // _STEP - low // _STEP + 1
        row = np.repeat(np.arange(len(parts)), parts)
        step = (high // _STEP)[row] - spread(np.zeros(len(parts), np.int64), parts)
        most, least = np.minimum(high[row], step * _STEP + _STEP - 1), np.maximum(low[row], step * _STEP)
        start, core, letters = place[row] - most, place[row] - step * _STEP, most - least + _STEP
        cores = ta.mixed(ta.hash_stretches(values, core, core + inner) ^ ta.mixed(sample[row] ^ ta.mixed(step.astype(np.uint64))))

        at, middle = spread(start, letters), np.repeat(core, letters)
        rest = np.where(at == middle, _CORE, data[np.where(at > middle, at + inner - 1, at)]).astype(np.uint8)
        ends = np.r_[0, np.cumsum(letters)].astype(np.int32)
        rest = pa.BinaryArray.from_buffers(pa.binary(), len(letters), [None, pa.py_buffer(ends), pa.py_buffer(rest.tobytes())])
        columns = [pa.array(cores.view(np.int64)), batch["doc_id"].take(pa.array(own[row])), pa.array(begin[row] + start - first[row], pa.int32()), pa.array(single[row]), rest]
        yield pa.RecordBatch.from_arrays(columns, ["core", "doc_id", "start", "single", "rest"])


def _equal(texts: list[bytes]) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Each distinct string of ``_STEP`` bytes, with the texts and places where it starts."""
    text = b"".join(texts)
    own = [n for n, part in enumerate(texts) for _ in part]
    first = np.cumsum([0, *map(len, texts)]).tolist()
    order = [k for k in suffix_order(text) if k + _STEP <= first[own[k] + 1]]
    for string, places in groupby(order, lambda k: text[k : k + _STEP]):
        yield string, [(own[k], k - first[own[k]]) for k in places]


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct strings of each batch of parts: how often they are there, and where in single stretches."""
    for batch in batches:
        parts: dict[int, dict[bytes, list[tuple[int, int, bool]]]] = {}
        for core, doc, start, single, rest in zip(*(batch[c].to_pylist() for c in ("core", "doc_id", "start", "single", "rest"))):
            parts.setdefault(core, {}).setdefault(rest, []).append((doc, start, single))
        found = []
        for core, texts in parts.items():
            rows = list(texts.values())
            for string, places in _equal(list(texts)):
                where = [{"doc_id": doc, "start": start + k} for n, k in places for doc, start, single in rows[n] if single]
                found.append((core, string, sum(len(rows[n]) for n, _ in places), where))
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int32())])))
        columns = zip(*found) if found else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["core", "string", "n", "places"])


def _repeated(parts: DataFrame) -> DataFrame:
    """Repeated strings of single stretches as (doc_id, start, count), from the parts of all stretches.

    Where all parts with one core are equal, they are repeated as a whole. The
    strings of others are added up by task first and then dealt out one by one, so
    a core that many texts share with different text around it is spread over all tasks.
    """
    text = F.xxhash64("rest")
    cores = parts.groupBy("core").agg(F.count("*").alias("n"), (F.min(text) == F.max(text)).alias("alike")).where("n > 1").drop("n")
    shared = stored(parts.join(stored(cores, "byte-cores"), "core"), "shared-byte-parts")
    whole = shared.where("alike and single").select("doc_id", "start", (F.octet_length("rest") - (_STEP - 1)).alias("count"))
    strings = shared.where("not alike").select("core", "doc_id", "start", "single", "rest")
    strings = stored(strings.mapInArrow(_strings, "core long, string binary, n long, places array<struct<doc_id: long, start: int>>"), "byte-strings")
    alone = F.flatten(F.collect_list(F.when(F.col("n") == 1, F.col("places"))))
    others = strings.groupBy("core", "string").agg(F.sum("n").alias("n"), alone.alias("places")).where("n > 1")
    places = strings.where("n > 1").select("places").union(others.select("places")).select(F.inline("places"))
    return whole.union(places.withColumn("count", F.lit(1)))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where texts of ``docs`` (doc_id, text) hold strings of ``length`` UTF-8 bytes that also start anywhere else.

    Returns doc_id and ``repeats``, an array of (start, count): ``count``
    successive strings from byte ``start`` on are repeated. Texts without any have
    no row, and neither have rows with a null id or text. A doc_id stands for one
    row; a text that is there under two ids is repeated.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    index = stored(docs.mapInArrow(lambda b: _index(b, length), "sample long, stretch long, doc_id long, start int, count int"), "byte-stretches")
    several = index.groupBy("sample").agg(F.count("*").alias("n"), (F.min("stretch") == F.max("stretch")).alias("alike")).where("n > 1").drop("n")
    shared = stored(index.join(stored(several, "byte-samples"), "sample"), "shared-byte-stretches")
    others = shared.where("not alike").drop("alike")
    place = F.struct("doc_id", "start")
    kinds = stored(others.groupBy("sample", "stretch").agg(F.min(place).alias("first"), F.count("*").alias("n")), "other-byte-stretches")
    twice = others.join(kinds.where("n > 1").select("sample", "stretch"), ["sample", "stretch"])
    whole = shared.where("alike").select("doc_id", "start", "count").union(twice.select("doc_id", "start", "count"))
    firsts = others.join(kinds, ["sample", "stretch"]).where(F.col("first") == place)
    open_ = firsts.groupBy("doc_id").agg(F.collect_list(F.struct("sample", "start", "count", (F.col("n") == 1).alias("single"))).alias("open"))
    parts = docs.join(open_, "doc_id").select("doc_id", "text", "open").mapInArrow(lambda b: _parts(b, length), "core long, doc_id long, start int, single boolean, rest binary")
    parts = _repeated(stored(parts, "byte-parts"))
    return whole.union(parts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, ``spans`` (start, bytes) removed and the bytes ``kept`` of every row of ``docs`` (doc_id, text).

    All copies go, the first one too. A null text has no bytes.
    """
    joined = docs.select("doc_id", "text").join(stored(find_repeats(docs, length), "byte-repeats"), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, "text"):
            data, first = ta.text_bytes(batch["text"])
            lists = batch["repeats"].fill_null([])
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            start, count = (lists.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            gone = np.zeros(len(data) + 1, np.int64)
            np.add.at(gone, first[row] + start, 1)
            np.add.at(gone, first[row] + start + count + length - 1, -1)
            gone = np.cumsum(gone)[:-1] > 0
            kept, spans = [], []
            for a, b in zip(first, first[1:]):
                own = gone[a:b]
                edges = np.flatnonzero(np.diff(np.r_[False, own, False]))
                kept.append(data[a:b][~own].tobytes())
                spans.append([{"start": int(x), "bytes": int(y - x)} for x, y in zip(edges[::2], edges[1::2])])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("bytes", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first)), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return joined.select("doc_id", "text", "repeats").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: int, bytes: int>>, kept binary")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document are repeated somewhere, with a digest of the others."""
    found = remove_repeats(load(spark, sf_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
