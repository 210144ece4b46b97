"""Finding and collapsing texts that repeat themselves over and over: refrains, stuck generators, tables of one row.

A run is a stretch of successive words with a smallest period q, at least two
periods long, that no neighbouring word extends. Each run starts over with a
Lyndon word, the least of its rotations in one of the two orders of words. So
the longest Lyndon word from every place, in both orders, gives all candidates
for a period; a suffix tree of the words and one of the reversed words tell in
constant time how far a candidate reaches on either side.

Trees are built only for stretches that can hold a run. Half of a run's least
length is repeated one period on, so every word of a run lies in some group
of that many words that occurs twice. All other words are left out first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyfacts.llm.storage import pack
from dailyfacts.llm.suffix_tree import SuffixTree
from dailyfacts.llm.textarrays import hash_runs, hash_words, mixed, portions, split_words

#: Words that a run has at least.
LEAST = 12
NEW = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` with ``n_words``, their ``runs`` (start, length, period) and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space and numbered from 0; runs are
    sorted by start, then period, and have ``least`` words or more, and at least 4. The collapsed text
    has single spaces between words, and lacks every word that some run holds
    after its first period. A null text has no words. ``docs`` need doc_id and
    text; older columns with the names of new ones are replaced.
    """
    if least < 4:
        raise ValueError("a run has four words at least")
    new = ("n_words", "runs", "collapsed")
    packed = pack(docs)
    schema = T.StructType([*packed.schema, *T.StructType.fromDDL(NEW)])
    found = packed.mapInArrow(partial(_collapse, least=least), schema)
    old = [F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in docs.columns if c.lower() not in new]
    return found.select(*old, *new)


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "text"):
        words = split_words(batch["text"])
        low, high = stretches(hash_words(words), words.first, least)
        owner = np.searchsorted(words.first, low, "right") - 1
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        runs, kept = [], []
        for n, text in enumerate(batch["text"]):
            of_text = (text.as_py() or "").encode().split()
            first, mine = words.first[n], slice(ends[n], ends[n + 1])
            found = [(start + at - first, length, period) for at, to in zip(low[mine].tolist(), high[mine].tolist()) for start, length, period in find_runs(of_text[at - first : to - first], least)]
            runs.append(found)
            kept.append(b" ".join(_first_periods(of_text, found) if found else of_text).decode())
        columns = [pa.array(np.diff(words.first)), pa.array([[dict(zip(("start", "length", "period"), map(int, r))) for r in sorted(found, key=lambda r: (r[0], r[2]))] for found in runs], pa.list_(RUN)), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "n_words", "runs", "collapsed"])


def _first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    within = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        within[start + period] += 1
        within[start + length] -= 1
    return [words[n] for n in np.flatnonzero(np.cumsum(within[:-1]) == 0).tolist()]


def stretches(hashes: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of several texts can lie, as the first and the following place of each stretch.

    Text i has the words first[i]:first[i + 1]. Within a stretch every word
    belongs to a group of ``least // 2`` words that the same stretch holds twice.
    """
    size = least // 2
    groups = hash_runs(hashes, size)
    low, high = first[:-1], first[1:]
    covered = len(hashes) + 1
    while True:
        fits = high - low >= least
        low, high = low[fits], high[fits]
        if (high - low).sum() == covered or not len(low):
            return low, high
        covered = (high - low).sum()
        lengths = high - low - size + 1
        owner = np.repeat(np.arange(len(low)), lengths)
        place = np.arange(lengths.sum()) + np.repeat(low - np.cumsum(lengths) + lengths, lengths)
        keys = groups[place] ^ mixed(owner.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        again = keys[order[1:]] == keys[order[:-1]]
        twice = np.sort(np.r_[order[1:][again], order[:-1][again]])
        place, owner = place[twice], owner[twice]
        breaks = np.flatnonzero((np.diff(place) > size) | (np.diff(owner) > 0)) + 1
        if not len(place):
            return place, place
        low, high = place[np.r_[0, breaks]], place[np.r_[breaks, len(place)] - 1] + size


def find_runs(words: list, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs of ``least`` words or more as (start, length, period), in no set order."""
    number = {word: n for n, word in enumerate(sorted(set(words)), 1)}
    values = [number[word] for word in words]
    size = len(values)
    ahead, back = SuffixTree(values), SuffixTree(values[::-1])
    then = np.r_[_next_less(ahead.rank), _next_less(-ahead.rank)]
    here = np.flatnonzero(then)
    then, here = then[here], here % max(size, 1)
    after, before = ahead.common(here, then), back.common(size - here, size - then)
    length, period = then - here + after + before, then - here
    whole = length >= np.maximum(least, 2 * period)
    return list(set(zip((here - before)[whole].tolist(), length[whole].tolist(), period[whole].tolist())))


def _next_less(rank: np.ndarray) -> np.ndarray:
    """For each suffix but the empty one, the next that is less, or 0: there its longest Lyndon word ends."""
    rank = rank.tolist()
    size = len(rank) - 1
    found, least = [0] * size, [size]
    for n in range(size - 1, -1, -1):
        while least and rank[least[-1]] > rank[n]:
            least.pop()
        if least:
            found[n] = least[-1]
        least.append(n)
    return np.array(found, np.int64)
