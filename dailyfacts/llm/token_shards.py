"""Token-id files: a corpus as shards of ids in document order, each shard one wavelet matrix.

A row of the files is one shard: its number, its documents and where each one
starts, and the matrix. Any token, the count of a token before a place and all
its places are found without unpacking the shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailyfacts.llm import textarrays as ta
from dailyfacts.llm.codebook import CodeBook, spread
from dailyfacts.llm.wavelet import WaveletMatrix
from dailyfacts.session import new_run_dir
from dailyfacts.tables import load

TOKENIZER = "byte_bpe_50k.json"
END = 0
#: Tokens in a shard, more only where one document has more.
SHARD_TOKENS = 4 << 20
#: Distinct short texts that the tokenizer gets as one.
_JOINED = 256
_ALL = np.arange(256)
_LETTER = (_ALL >= 0x41) & (_ALL <= 0x5A) | (_ALL >= 0x61) & (_ALL <= 0x7A)
_STOP = np.isin(_ALL, list(b".,\n"))
_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, starts array<long>, matrix binary"


def _units(texts: pa.Array) -> ta.Words:
    """Cut texts where byte-level tokens always end.

    That is before a single space between words, after a letter that a stop,
    comma or line break follows, and between a lone line break and a letter.
    """
    data, offsets = ta.text_bytes(texts)
    plain = (data < 0x80) & ~ta.WHITESPACE[data] & (data > 0x20)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        space = data[1:-1] == 0x20
        after = ~ta.WHITESPACE[data[2:]]
        cut[1:-2] = space & after & (plain[:-2] | plain[2:])
        cut[1:-1] |= _LETTER[data[:-1]] & _STOP[data[1:]]
        cut[2:-1] |= ~ta.WHITESPACE[data[:-2]] & (data[1:-1] == 0x0A) & _LETTER[data[2:]]
    cut[offsets] = True
    start = np.flatnonzero(cut[:-1])
    return ta.Words(data, start, np.r_[start[1:], len(data)] if len(start) else start, np.searchsorted(start, offsets))


def _encoder(tokenizer: Tokenizer):
    """Ids of cut-out texts. Many are joined and encoded as one; the bytes that each id stands for tell them apart."""
    vocabulary = tokenizer.get_vocab()
    size = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        size[number] = len(token)  # one letter stands for one byte

    def encode(words: ta.Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, start, end = words.data, words.start[rows], words.end[rows]
        second = data[np.minimum(start + 1, len(data) - 1)]
        joins = (end - start > 1) & (data[start] == 0x20) & (second > 0x20) & (second < 0x80)  # tokens end before such a text
        order = np.argsort(~joins, kind="stable")
        length = (end - start)[order]
        many = int(joins.sum())
        text = data[spread(start[order], length)].tobytes()
        ends = np.cumsum(length)
        cuts = [0, *ends[:many][_JOINED - 1 :: _JOINED].tolist(), *ends[max(many - 1, 0) :].tolist()]
        found = tokenizer.encode_batch_fast([text[a:b].decode() for a, b in zip(cuts, cuts[1:]) if a < b], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.int32) for e in found])
        last = np.searchsorted(np.cumsum(size[ids]), ends) + 1
        first = np.r_[0, last[:-1]]
        back = np.argsort(order)
        return ids[spread(first[back], (last - first)[back])], (last - first)[back]

    return encode


@cache
def _book(tokenizer: str) -> CodeBook:
    """Kept for as long as a worker lives, so that its tasks share what they have encoded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CodeBook(_encoder(Tokenizer.from_str(tokenizer)))


def write_shards(docs: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each followed by ``end``, in ascending doc_id order.

    ``tokenizer`` is the text of a tokenizer file for byte-level pairs. A null text
    has only the end id. Rows without a doc_id come first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    bits = max(end, Tokenizer.from_str(tokenizer).get_vocab_size() - 1).bit_length()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = _book(shared.value)
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def shard() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x, _ in held])
            lengths = np.concatenate([n for _, _, n in held])
            doc_ids = [d for docs, _, _ in held for d in docs]
            row = [number, len(ids), doc_ids, np.cumsum(lengths) - lengths, WaveletMatrix.build(ids, bits).to_bytes()]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], ["shard", "n_tokens", "doc_ids", "starts", "matrix"])

        for batch in ta.portions(batches, "text"):
            ids, first = book.ids(_units(batch["text"]))
            ids = np.insert(ids, first[1:], end)
            lengths = np.diff(first) + 1
            if held and size + len(ids) > SHARD_TOKENS:
                yield shard()
                number, held, size = number + 1, [], 0
            held.append((batch["doc_id"].to_pylist(), ids, lengths))
            size += len(ids)
        if held:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, _SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the whole sequence, read back from the files: doc_id, start, n_tokens, ids_crc32."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["matrix"]).values().astype("<u4")
                cuts = [*row["starts"], len(ids)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(row["doc_ids"]), pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["starts"], pa.int64()),
                        pa.array(np.diff(cuts), pa.int64()),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                    ],
                    ["shard", "doc_id", "own", "n_tokens", "ids_crc32"],
                )

    files = spark.read.schema(_SCHEMA).parquet(path)
    found = files.select("shard", "doc_ids", "starts", "matrix").mapInArrow(unpack, "shard long, doc_id long, own long, n_tokens long, ids_crc32 long")
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(offsets, "shard").select("doc_id", (F.col("before") + F.col("own")).alias("start"), "n_tokens", "ids_crc32")


def tokenised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files, then return what the files say of each."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_run_dir(spark, "token-ids")
    write_shards(load(spark, sf_dir, "documents"), tokenizer, path)
    return read_documents(spark, path)
