"""Encode texts with a SentencePiece byte-pair model, and decode them, in numpy.

Words of equal length advance together through a Viterbi search. At each end
position the hashes of all stretches that end there are looked up among the
model's pieces; of those that byte-pair merging would really leave next to the
piece before, the longest is kept as the back-pointer. For each prefix exactly
one piece passes, so the path is the segmentation that merging gives. A long word
goes through the same search alone, block by block.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from dailyfacts.llm import textarrays as ta
from dailyfacts.llm.codebook import CodeBook, spread
from dailyfacts.tables import load

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
_NORMAL, _BYTE = 1, 6
_NEVER = np.inf
_PAIR_SLOTS = 1 << 22
_KEY_SLOTS = 1 << 20
#: Bytes from which on a word is searched by itself, and how many of them are looked up together.
_LONG = 1 << 10
_BLOCK = 1 << 16


class Pieces(NamedTuple):
    """The model as arrays; piece ids index ``time``, ``left``, ``right``, and ``start``/``length`` in ``data``."""

    maybe: np.ndarray  # where the low bits of some piece's hash point, to pass over most that is no piece
    keys: np.ndarray  # sorted hashes of pieces
    ids: np.ndarray  # and the piece of each
    longest: int
    time: np.ndarray  # when merging makes the piece; 0 for a single character
    left: np.ndarray  # the two pieces it's made of, or -1
    right: np.ndarray
    maybe_pair: np.ndarray
    pairs: np.ndarray  # sorted left * size + right of all that can be merged
    merged_at: np.ndarray  # and when
    joined: np.ndarray  # which pairs of characters some piece holds, by a hash
    characters: np.ndarray  # sorted numbers of the characters that are pieces
    bytes_from: int  # id of the piece for byte 0
    data: np.ndarray
    start: np.ndarray
    length: np.ndarray


def read_model(model: bytes) -> Pieces:
    """Arrays for a byte-pair model with byte fallback and no text normalisation."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or proto.normalizer_spec.name != "identity":
        raise ValueError("a byte-pair model with byte fallback and identity normalisation is needed")
    size = len(proto.pieces)
    ids = {p.piece.replace(SPACE, " "): k for k, p in enumerate(proto.pieces) if p.type == _NORMAL}
    when = {text: 1e-6 - proto.pieces[k].score if len(text) > 1 else 0.0 for text, k in ids.items()}
    time, left, right = np.full(size, _NEVER), np.full(size, -1), np.full(size, -1)
    pairs, reached = [], []
    for text, k in ids.items():
        for cut in range(1, len(text)):
            a, b = ids.get(text[:cut]), ids.get(text[cut:])
            if a is not None and b is not None:
                pairs.append((a * size + b, when[text]))
        parts = _merge(text, when)
        if parts is not None:
            time[k] = when[text]
            reached.append(k)
            if parts:
                left[k], right[k] = ids[parts[0]], ids[parts[1]]
    pairs.sort()
    joined = np.zeros(_PAIR_SLOTS, bool)
    for text in ids:
        joined[_pair_slots(_characters(np.frombuffer(text.encode(), np.uint8))[1])] = True
    single = "".join(text for text in ids if len(text) == 1)
    characters = np.sort(_characters(np.frombuffer(single.encode(), np.uint8))[1])
    texts = [b"" for _ in range(size)]
    for text, k in ids.items():
        texts[k] = text.encode()
    first_byte = next(k for k, p in enumerate(proto.pieces) if p.type == _BYTE)
    for value in range(256):
        texts[first_byte + value] = bytes([value])
    length = np.array([len(t) for t in texts])
    data, start = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(length) - length
    reached = np.array(reached)
    keys = ta.hash_words(ta.Words(data, start[reached], start[reached] + length[reached], np.array([0, len(reached)])))
    order = np.argsort(keys)
    maybe, maybe_pair = np.zeros(_KEY_SLOTS, bool), np.zeros(_KEY_SLOTS, bool)
    maybe[keys & np.uint64(_KEY_SLOTS - 1)] = True
    pair_keys = np.array([p for p, _ in pairs])
    maybe_pair[_slot(pair_keys)] = True
    return Pieces(
        maybe, keys[order], reached[order], int(length[reached].max()), time, left, right, maybe_pair, pair_keys, np.array([t for _, t in pairs]), joined, characters, first_byte, data, start, length,
    )


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair * 0x5851F42D4C957F2D >> 43) & (_KEY_SLOTS - 1)


def _merge(text: str, when: dict[str, float]) -> tuple[str, str] | tuple[()] | None:
    """The two parts merged last if merging ``text`` ends in one piece, () for one character, else None."""
    parts, last = list(text), ()
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: (when.get(parts[i] + parts[i + 1], _NEVER), i))
        if parts[best] + parts[best + 1] not in when:
            return None
        last = (parts[best], parts[best + 1])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return last


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each UTF-8 character starts, and a number for it."""
    start = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.r_[data, np.zeros(3, np.uint8)].astype(np.uint32)
    value = padded[start]
    going = np.flatnonzero(value >= 0xC0)  # characters of more than one byte
    for k in (1, 2, 3):
        following = padded[start[going] + k]
        more = (following & 0xC0) == 0x80
        going = going[more]
        value[going] += following[more] << np.uint32(8 * k)
    return start, value


def _pair_slots(values: np.ndarray) -> np.ndarray:
    pair = values[:-1].astype(np.uint64) << np.uint64(32) | values[1:]
    return pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)


def _units(texts: pa.Array, pieces: Pieces) -> ta.Words:
    """Cut texts, each with a space before it, between characters that no piece holds side by side.

    A character that is no piece itself always stands alone.
    """
    data, offsets = ta.text_bytes(texts)
    full = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[full], 0x20)
    shift = np.zeros(len(offsets), np.int64)
    shift[full + 1] = 1
    offsets = offsets + np.cumsum(shift)
    start, value = _characters(data)
    if not len(start):
        return ta.Words(data, start, start, np.zeros(len(offsets), np.int64))
    cut = np.r_[True, ~pieces.joined[_pair_slots(value)]]
    stranger = ~np.isin(np.arange(0x80), pieces.characters)[np.minimum(value, 0x7F)]
    rare = np.flatnonzero(value >= 0x80)
    at = np.minimum(np.searchsorted(pieces.characters, value[rare]), len(pieces.characters) - 1)
    stranger[rare] = pieces.characters[at] != value[rare]
    cut |= stranger
    cut[1:] |= stranger[:-1]
    cut[np.searchsorted(start, offsets[:-1][full])] = True
    start = start[cut]
    return ta.Words(data, start, np.r_[start[1:], len(data)], np.searchsorted(start, offsets))


def _stay_apart(a: np.ndarray, b: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Whether merging the text of pieces a and b together would leave just these two.

    Goes back in time through the pieces that touched at the border: if some two
    could be merged before either was merged away from it, they would have been.
    """
    apart, rows = np.ones(len(a), bool), np.arange(len(a))
    until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
    while len(rows):
        key = a * len(pieces.time) + b
        clash = np.zeros(len(rows), bool)
        maybe = np.flatnonzero(pieces.maybe_pair[_slot(key)])
        at = np.minimum(np.searchsorted(pieces.pairs, key[maybe]), len(pieces.pairs) - 1)
        when = np.where(pieces.pairs[at] == key[maybe], pieces.merged_at[at], _NEVER)
        clash[maybe] = (when < until_a[maybe]) & (when <= until_b[maybe]) & (when < _NEVER)
        apart[rows[clash]] = False
        later = pieces.time[a] > pieces.time[b]
        until_a, until_b = np.where(later, pieces.time[a], until_a), np.where(later, until_b, pieces.time[b])
        a, b = np.where(later, pieces.right[a], a), np.where(later, b, pieces.left[b])
        go = ~clash & (a >= 0) & (b >= 0)
        rows, a, b, until_a, until_b = rows[go], a[go], b[go], until_a[go], until_b[go]
    return apart


class _Verdicts:
    """Answers of _stay_apart, remembered for the pairs asked last."""

    def __init__(self, pieces: Pieces) -> None:
        self._pieces = pieces
        self._keys, self._apart = np.full(_KEY_SLOTS, -1), np.zeros(_KEY_SLOTS, bool)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * len(self._pieces.time) + b
        slot = _slot(key)
        apart, new = self._apart[slot], np.flatnonzero(self._keys[slot] != key)
        if len(new):
            apart[new] = _stay_apart(a[new], b[new], self._pieces)
            self._keys[slot[new]], self._apart[slot[new]] = key[new], apart[new]
        return apart


def _viterbi(text: np.ndarray, pieces: Pieces, stay_apart: _Verdicts) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of words of equal length (rows of bytes), right-aligned, and how many each has; 0 pieces: none fit."""
    count, size = text.shape
    sums = np.zeros((size + 1, count), np.uint64)
    np.cumsum(ta._BYTE_VALUES[text.T] * ta._POWERS[:size, None], axis=0, out=sums[1:])
    last = np.full((size + 1, count), -1, np.int64)
    rows = np.arange(count)
    for end in range(1, size + 1):
        for length in range(1, min(end, pieces.longest) + 1):
            begin = end - length
            open_ = rows if begin == 0 else np.flatnonzero(last[begin] >= 0)
            if not len(open_):
                continue
            key = ta.mixed((sums[end, open_] - sums[begin, open_]) * ta._INVERSES[begin])
            maybe = pieces.maybe[key & np.uint64(_KEY_SLOTS - 1)]
            open_, key = open_[maybe], key[maybe]
            at = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
            fits = pieces.keys[at] == key
            open_, piece = open_[fits], pieces.ids[at[fits]]
            if begin and len(open_):
                good = stay_apart(last[begin, open_], piece)
                open_, piece = open_[good], piece[good]
            last[end, open_] = piece
    ids, many = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
    at, going = np.full(count, size), np.flatnonzero(last[size] >= 0)
    while len(going):
        piece = last[at[going], going]
        many[going] += 1
        ids[going, size - many[going]] = piece
        at[going] -= pieces.length[piece]
        going = going[at[going] > 0]
    return ids, many


def _fitting(text: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, int]]:
    """Where each piece found in the text begins and ends, and its id, by end and then by length."""
    for at in range(0, len(text), _BLOCK):
        low = max(0, at - pieces.longest + 1)
        values, found = ta._BYTE_VALUES[text[low : at + _BLOCK]], []
        for length in range(1, min(len(values), pieces.longest) + 1):
            keys = ta.hash_runs(values, length)
            begin = np.flatnonzero(pieces.maybe[keys & np.uint64(_KEY_SLOTS - 1)])
            place = np.minimum(np.searchsorted(pieces.keys, keys[begin]), len(pieces.keys) - 1)
            fits = (pieces.keys[place] == keys[begin]) & (begin + low + length > at)
            begin = begin[fits] + low
            found.append(np.stack([begin, begin + length, pieces.ids[place[fits]]]))
        begin, end, piece = np.concatenate(found, 1)
        order = np.argsort(end, kind="stable")
        yield from zip(begin[order].tolist(), end[order].tolist(), piece[order].tolist())


def _long_word(text: np.ndarray, pieces: Pieces, stay_apart: _Verdicts) -> np.ndarray:
    """What ``_viterbi`` finds, for one word of any length; its bytes if no pieces fit."""
    last, known = array("i", [-1]) * (len(text) + 1), {}
    for begin, end, piece in _fitting(text, pieces):
        if begin:
            pair = last[begin], piece
            if pair[0] < 0:
                continue
            if pair not in known:
                known[pair] = bool(stay_apart(*np.array(pair)[:, None])[0])
            if not known[pair]:
                continue
        last[end] = piece
    if last[-1] < 0:
        return text.astype(np.int64) + pieces.bytes_from
    ids, at = array("i"), len(text)
    while at:
        ids.append(last[at])
        at -= int(pieces.length[last[at]])
    return np.array(ids)[::-1]


def _encoder(pieces: Pieces):
    stay_apart = _Verdicts(pieces)

    def encode(words: ta.Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, size = words.start[rows], words.end[rows] - words.start[rows]
        many, found = np.zeros(len(rows), np.int64), []
        for length in np.unique(size):
            own = np.flatnonzero(size == length)
            if length > _LONG:
                for k in own:
                    ids = _long_word(words.data[start[k] : start[k] + length], pieces, stay_apart)
                    many[k] = len(ids)
                    found.append((np.array([k]), ids))
                continue
            for part in np.array_split(own, len(own) * int(length) // (1 << 21) + 1):
                text = words.data[start[part][:, None] + np.arange(length)]
                ids, many[part] = _viterbi(text, pieces, stay_apart)
                none = many[part] == 0
                ids[none] = text[none].astype(np.int64) + pieces.bytes_from
                many[part[none]] = length
                found.append((part, ids[np.arange(length) >= length - many[part][:, None]]))
        flat, first = np.empty(many.sum(), np.int32), np.cumsum(many) - many
        for part, ids in found:
            flat[spread(first[part], many[part])] = ids
        return flat, many

    return encode


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, token ids of the whole text, and whether decoding them gives the text back.

    The ids are those of the model's own library. Null and empty texts have no
    ids. A text that holds the sign that stands for a space inside pieces comes
    back with a space there, as with any decoder of such models.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        book = CodeBook(_encoder(pieces))
        for batch in ta.portions(batches, "text"):
            texts = batch["text"].fill_null("")
            plain = pc.replace_substring(texts, SPACE, " ")
            ids, first = book.ids(_units(plain, pieces))
            back = decode_ids(ids, first, pieces)
            same = pa.array([a == b for a, b in zip(back, texts.to_pylist())], pa.bool_())
            tokens = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first), pa.int64()), tokens, same], ["doc_id", "n_tokens", "ids", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, round_trip boolean")


def decode_ids(ids: np.ndarray, first: np.ndarray, pieces: Pieces) -> list[str]:
    """The texts of runs of ids, run i being first[i]:first[i + 1]; bytes that are no UTF-8 become replacement signs."""
    length = pieces.length[ids]
    data = pieces.data[spread(pieces.start[ids], length)]
    ends = np.r_[0, np.cumsum(length)][first]
    return [data[a:b].tobytes().decode(errors="replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text for rows of doc_id and ids; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"].to_pylist()
            first = np.cumsum([0, *(len(x or ()) for x in lists)])
            ids = np.array([i for x in lists for i in x or ()], np.int64)
            texts = [None if x is None else t for x, t in zip(lists, decode_ids(ids, first, shared.value))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def default_model() -> bytes:
    """The model file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode(load(spark, sf_dir, "documents"), default_model())


def encode_kept(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode(docs, default_model())
