"""Operators that learn or search: held-out accuracy, and groups of vectors by brute force."""

import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from dailyfacts.llm import embedding_dedup, language_id, toxicity
from dailyfacts.llm.small_worlds import SmallWorld
from dailyfacts.tables import load


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = toxicity.document_toxicity(spark, folder).join(load(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    hit = ((found.predicted == 1) & (found.toxic == 1)).sum()
    assert hit >= 0.6 * (found.toxic == 1).sum() and hit >= 0.8 * (found.predicted == 1).sum()


def test_disguised_words_and_harmless_phrases(spark):
    # Made-up texts: "blorg" stands for an insult, which "blorg fish" and "a blorg" are not.
    texts = [f"you blorg {n}" for n in range(40)] + [f"saw a blorg fish {n}" for n in range(8)] + [f"you saw fish {n} a day" for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = toxicity.learn(docs, docs.select("doc_id", (F.col("doc_id") < 40).cast("int").alias("toxic")))
    assert lexicon.terms and all("blo" in term for term in lexicon.terms)
    tests = ["saw BL0RG!", "two blоrg", "saw a blorg fish", None, "", "you fish", "you blorg saw a blorg fish"]
    scores = [r.score for r in toxicity.with_scores(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string").coalesce(1), lexicon).orderBy("doc_id").collect()]
    assert [score > 0.5 for score in scores] == [True, True, False, False, False, False, True]
    assert scores[3] == scores[4] == scores[5] == scores[2]


def test_languages_of_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = load(spark, folder, "pages")
    found = language_id.page_languages(spark, folder).join(pages, "page_id")
    right = found.where(F.col("lang") == F.regexp_extract("url", r"//[^/]+/(\w\w)/", 1)).count()
    assert right >= 0.97 * pages.count()
    odd = spark.createDataFrame([(1, None, None), (2, "nonsense", "")], "page_id long, url string, html string")
    assert language_id.identify(odd, load(spark, folder, "documents")).where("lang is not null").count() == 2


def test_vector_groups(spark):
    random = np.random.default_rng(3)
    centre = random.normal(size=(60, 16))
    vectors = np.concatenate([centre, centre[:30] + random.normal(scale=0.07, size=(30, 16)), np.repeat(centre[:1], 40, 0), centre[1] + random.normal(scale=0.05, size=(80, 16))])
    rows = [(n, v.tolist()) for n, v in enumerate(vectors.astype(np.float32))] + [(900, None), (901, [0.0] * 16), (902, [None, *[1.0] * 15]), (903, [float("nan")] * 16), (904, [1.0])]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), shard=64).collect()}
    exact = vectors.astype(np.float32).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= 0.95
    assert [found[n].n_links for n in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    top = np.arange(len(vectors))
    for _ in range(20):
        top = np.where(linked, top, len(top)).min(1)
    assert [found[n].component_id for n in range(len(vectors))] == top.tolist()
    assert all(found[n].n_links == 0 and found[n].component_id == n for n in range(900, 905))


def test_looking_up_a_shard_takes_little_more_memory_than_the_shard():
    random = np.random.default_rng(4)
    vectors = random.normal(size=(3000, 16))
    vectors[1500:] = vectors[:1500] + random.normal(scale=0.02, size=(1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(vectors)
    tracemalloc.start()
    a, b, left = embedding_dedup._links(vectors, vectors, graph, 0.95)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    exact = np.argwhere(vectors @ vectors.T >= 0.95)
    assert len(left) == 0 and len(a) >= 0.99 * len(exact)
    assert peak < 40_000_000
