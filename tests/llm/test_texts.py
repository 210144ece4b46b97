"""Text operators against brute force, over small made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from dailyfacts.llm import byte_dedup, decontamination, language_model, pieces, simhash, substring_dedup, token_shards
from dailyfacts.llm.suffix_order import suffix_order

SCHEMA = "doc_id long, text string, others string, n_words int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: shared passages, repeated rows' texts, nulls, blanks, one long text."""
    pick = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "été", "日本", "x", "12", "...", "o'clock"]
    passage = " ".join(pick.choice(words) + str(pick.randrange(50)) for _ in range(70))
    texts = [" ".join(pick.choice(words) + str(pick.randrange(90)) for _ in range(pick.randrange(5, 160))) for _ in range(24)]
    texts += [f"{texts[0]}\n{passage}  {texts[1]}", f"\t{passage} end", passage, texts[3], texts[3], None, "", "   ", "one", " ".join([passage, *texts] * 6)]
    return [(n, text, "kept as it is", None) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_passages_of_earlier_documents_go(docs, rows):
    seen, want = set(), {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(50)}
        seen.update(runs)
        want[doc] = ([w for k, w in enumerate(words) if k not in gone], len(gone))
    found = substring_dedup.remove_copies(docs.select("doc_id", "text")).collect()
    assert {r.doc_id: ((r.text or "").split(), r.n_removed) for r in found} == {k: (" ".join(w).split(), n) for k, (w, n) in want.items()}


def test_repeated_bytes_go(docs, rows):
    data = {doc: (text or "").encode() for doc, text, *_ in rows}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    for r in byte_dedup.remove_repeats(docs).collect():
        own = data[r.doc_id]
        gone = {k + j for k in range(len(own) - 199) if seen[own[k : k + 200]] > 1 for j in range(200)}
        assert r.kept == bytes(b for k, b in enumerate(own) if k not in gone)


def test_a_passage_with_different_text_around_it_is_spread(spark):
    # Made-up texts: one passage in all of them, after and before few or many different bytes.
    pick = random.Random(8)
    passage = "".join(pick.choices("abcdefgh ", k=420))
    texts = ["".join(pick.choices("xyz", k=90)) + passage + "".join(pick.choices("uvw", k=90)) for _ in range(300)]
    seen = Counter(t[k : k + 200] for t in texts for k in range(len(t) - 199))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = byte_dedup.find_repeats(docs)
    places = [(r.doc_id, start + k) for r in found.collect() for start, count in r.repeats for k in range(count)]
    assert sorted(places) == [(n, k) for n, t in enumerate(texts) for k in range(len(t) - 199) if seen[t[k : k + 200]] > 1]
    assert "hashpartitioning(sample" not in found._jdf.queryExecution().toString()  # else one task gets all the texts around it


def test_suffix_order():
    pick = random.Random(1)
    for _ in range(500):
        text = bytes(pick.choices(b"abc"[: pick.randint(1, 3)], k=pick.randrange(30)))
        assert suffix_order(text) == sorted(range(len(text)), key=lambda k: text[k:])


def test_benchmark_passages_are_found_and_dropped(spark, docs, rows):
    items = [(1, " ".join(rows[2][1].split()[3:20]).replace("alpha", "ALPHA").replace("gamma", "Gamma")), (2, "one"), (2, "one"), (None, "two"), (3, None), (4, "?!")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_overlaps(docs, items).collect()}
    assert found[32].n_words == 1 and found[32].hit_words == [0] and found[32].items == ["2"]
    hit = {k for k, r in found.items() if r.hit_words}
    assert {2, 32} <= hit and not found[29].hit_words
    left = decontamination.drop_overlapping(docs, items)
    assert left.schema == docs.schema
    assert {r.doc_id for r in left.collect()} == {k for k, *_ in rows} - hit
    assert decontamination.find_overlaps(docs, items.limit(0)).where(F.size("hit_words") > 0).count() == 0


def test_rows_stand_alone_whatever_the_size_of_the_benchmark(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three"), (1, "four five"), (None, "one"), (None, "six"), (1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (2, "five"), (3, "two three"), (4, "five")], "item_id long, text string")
    want = [(1, 0, [], []), (1, 2, [1], ["2", "4"]), (1, 3, [0, 1, 2], ["1", "3"]), (None, 1, [0], ["1"]), (None, 1, [], [])]
    for size in (decontamination.BLOCK_BYTES, 4):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        assert sorted(map(tuple, decontamination.find_overlaps(docs, items).collect()), key=str) == want


def test_near_fingerprints_are_grouped(spark):
    pick = random.Random(2)
    centre = [pick.getrandbits(64) for _ in range(20)]
    values = {c for x in centre for c in [x, *(x ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))) for _ in range(90))]}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    top = {v: v for v in values}

    def root(v):
        while top[v] != v:
            v = top[v]
        return v

    for k, a in enumerate(values):
        for b in values[:k]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and root(a) != root(b):
                top[max(root(a), root(b))] = min(root(a), root(b))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_links(frame)
    found = dict(map(tuple, simhash.components(links).collect()))
    assert {v: found.get(v, v) for v in values} == {v: root(v) for v in values}
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_pieces_are_the_librarys(docs, rows):
    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode(docs, model)
    found = encoded.collect()
    assert {r.doc_id: r.ids for r in found} == {doc: library.encode(text or "") for doc, text, *_ in rows}
    assert all(r.round_trip for r in found)
    assert dict(map(tuple, pieces.decode(encoded, model).collect())) == {doc: text or "" for doc, text, *_ in rows}


def test_pieces_of_endless_words():
    # Made-up texts without a place to cut them: rules, blanks, and mixtures of signs.
    model = pieces.default_model()
    library, arrays = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.read_model(model)
    pick = random.Random(4)
    texts = ["-" * 2_200_001, " " * 70_001 + "x", *("".join(pick.choices(signs, k=70_000)) for signs in ("-=", "ae ", "  -", "thein"))]
    ids, first = pieces.CodeBook(pieces._encoder(arrays)).ids(pieces._units(pieces.pa.array(texts), arrays))
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == library.encode(text)
    assert pieces.decode_ids(ids, first, arrays) == texts


def test_pieces_around_rare_characters():
    model = pieces.default_model()
    library, arrays = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.read_model(model)
    pick = random.Random(5)
    rare = [chr(n) for n in (*range(1, 32), 0x7F, 0x85, 0x200B, 0xFEFF, 0xFFFD, *range(0x1F300, 0x1F9FF, 3), *range(0x3400, 0x9FFF, 97), *range(0x10A0, 0x1200, 5))]
    texts = ["cat🥈 dog", *("".join(pick.choices([*"abe  th\n", *pick.choices(rare, k=4)], k=pick.randint(1, 30))) for _ in range(20_000))]
    ids, first = pieces.CodeBook(pieces._encoder(arrays)).ids(pieces._units(pieces.pa.array(texts), arrays))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == library.encode(texts)


def test_token_files_hold_all_ids_in_order(spark, docs, rows, scratch):
    tokenizer = token_shards.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER))
    token_shards.write_shards(docs, tokenizer.to_str(), f"{scratch}/ids")
    start = 0
    for r, (doc, text, *_) in zip(token_shards.read_documents(spark, f"{scratch}/ids").orderBy("doc_id").collect(), rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc, start, len(ids), token_shards.zlib.crc32(data))
        start += len(ids)


def test_token_ids_are_the_librarys():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER)
    library, pick = token_shards.Tokenizer.from_file(path), random.Random(6)
    signs = [" ", " ", "\n", "\r\n", "\t", ".", ",", "'s", "'", "!", "a", "the", "Word", "é", "日本", "12", "\u00a0", "\u2028", "\x85"]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 25))) for _ in range(30_000)]
    ids, first = token_shards._book(library.to_str()).ids(token_shards._units(pieces.pa.array(texts)))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, a, b, e in zip(texts, first, first[1:], expected) if ids[a:b].tolist() != e.ids] == []


def test_language_model_is_a_distribution_and_learns(docs):
    model = language_model.train(docs)
    scored = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert all(r.n_known == r.n_tokens for r in scored.values())
    assert sum(r.score for r in scored.values()) > sum(r.base_score for r in scored.values())
    assert scored[29].n_tokens == scored[30].n_tokens == 1 and scored[29].score == scored[30].score


@pytest.mark.parametrize("stage, copy", [(simhash.keep_one_of_each_group, 28), (substring_dedup.drop_repeated_passages, 26)])
def test_stages_keep_columns_and_clean_texts(spark, docs, rows, stage, copy):
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    kept = {r.doc_id: r for r in left.collect()}
    assert 3 in kept and copy not in kept and kept[5].text == rows[5][1] and kept[5].others == "kept as it is"
    assert stage(spark, docs.limit(0), "").count() == 0


def test_digest_of_nothing(spark):
    empty = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    (row,) = byte_dedup.remove_repeats(empty).collect()
    assert (row.n_bytes, row.kept, hashlib.sha256(row.kept).hexdigest()[:8]) == (0, b"", "e3b0c442")


def _kneser_ney(texts, discounts):
    """A plain word-pair model: the probability of a word (or None, the end; or any unknown one) after another."""
    pairs = Counter(pair for text in texts for pair in zip(["<s>", *text.split()], [*text.split(), None]))
    before, total = Counter(b for _, b in pairs), Counter()
    for (a, _), n in pairs.items():
        total[a] += n
    less = lambda n, of: (0, *of)[min(n, 3)]
    rest = sum(less(n, discounts[1]) for n in before.values()) / (len(before) + 1)

    def probability(a, b):
        alone = (before[b] - less(before[b], discounts[1]) + rest) / len(pairs)
        spare = sum(less(n, discounts[0]) for (x, _), n in pairs.items() if x == a)
        return (pairs[a, b] - less(pairs[a, b], discounts[0]) + spare * alone) / total[a] if total[a] else alone

    return probability, before


def test_language_model_equals_a_plain_one(spark):
    # Two made-up words share half of their keys, which the pair model can't tell apart.
    names = [f"w{n}" for n in range(400_000)]
    keys = language_model.ta.hash_words(language_model.ta.split_words(language_model.pa.array(names))) >> np.uint64(32)
    order = np.argsort(keys)
    twin = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])[0]
    twins = [names[order[twin]], names[order[twin + 1]]]
    pick = random.Random(8)
    texts = [" ".join(pick.choices("a b c d e f g h".split(), range(1, 9), k=pick.randint(0, 12))) for _ in range(60)]

    def learned(texts):
        model = language_model.train(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"))

        def found(a, b):
            text = language_model.pa.array([" ".join(x for x in (a, b) if x not in ("<s>", None))])
            tokens, first = language_model._tokens(text)
            return language_model.probabilities(tokens, first, model)[0][int(a != "<s>")]

        return model, found

    model, found = learned(texts)
    plain, words = _kneser_ney([*texts, ""], (model.pair, model.word))
    for a in ("<s>", "a", "h", "unheard"):
        for b in (*"abch", None, "unknown"):
            assert found(a, b) == pytest.approx(plain(a, b)), (a, b)
        assert sum(found(a, b) for b in words) + found(a, "unknown") == pytest.approx(1)

    model, found = learned([*texts, f"a {twins[0]} a", *[f"b {twins[1]} c {twins[1]}"] * 9])
    for a in ("a", "b", *twins):
        assert sum(found(a, b) for b in (*"abcdefgh", None, *twins, "unknown")) == pytest.approx(1)
