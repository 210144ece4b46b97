"""Runs of random words against comparing each text with itself, shifted by every period."""

import random
from itertools import groupby

import numpy as np
import pytest

from dailyfacts.llm.periodic_runs import collapse_runs, find_runs
from dailyfacts.llm.suffix_tree import SuffixTree


def _runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:])]
        at = 0
        for same, places in groupby(equal):
            size = len(list(places))
            if same and size + period >= max(least, 2 * period):
                found.append((at, size + period, period))
            at += size
    smallest = {}
    for start, length, period in found:  # a run of period 2 is also one of period 4
        smallest.setdefault((start, length), period)
    return sorted(((start, length, period) for (start, length), period in smallest.items()), key=lambda r: (r[0], r[2]))


def test_suffix_tree():
    random.seed(4)
    for letters in (1, 2, 5):
        values = [random.randint(1, letters) for _ in range(60)]
        tree = SuffixTree(values)
        assert np.argsort(tree.rank).tolist() == sorted(range(61), key=lambda n: values[n:])
        one, other = np.triu_indices(61, 1)
        common = [next((n for n, (a, b) in enumerate(zip(values[i:], values[j:])) if a != b), len(values) - j) for i, j in zip(one, other)]
        assert tree.common(one, other).tolist() == common == tree.common(other, one).tolist()


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_of_random_words(letters):
    random.seed(letters)
    for _ in range(300):
        words = [str(random.randint(1, letters)) for _ in range(random.randint(1, 40))]
        for least in (2, 12):
            assert sorted(find_runs(words, least), key=lambda r: (r[0], r[2])) == _runs(words, least)


def test_collapsed_documents(spark):
    random.seed(9)
    texts = [None, "", " \n ", "one", "a b c d e " * 3, "x " * 13 + "y", "café ole   " * 7, "w1 " * 5 + "w2 " * 5]
    for _ in range(150):  # runs amid other words, some of them side by side
        parts = [random.choices("abcd", k=random.randint(1, 9)) * random.choice((1, 1, 3, 6)) for _ in range(random.randint(1, 6))]
        texts.append("\t".join(word for part in parts for word in part))
    texts.append(" ".join(str(n % 4001) for n in range(12_000)))
    docs = spark.createDataFrame([(n % 90 or None, text, n, n) for n, text in enumerate(texts)], "doc_id long, text string, runs long, others long")
    found = collapse_runs(docs).collect()
    assert len(found) == len(texts) and set(docs.columns) - {"runs"} < set(found[0].asDict())
    for row in found:
        words = (texts[row.others] or "").encode().split()
        expected = _runs(words, 12) if len(words) < 9000 else [(0, 12_000, 4001)]
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == expected
        dropped = {n for start, length, period in expected for n in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for n, w in enumerate(words) if n not in dropped)
    assert collapse_runs(docs.where("false")).count() == 0
