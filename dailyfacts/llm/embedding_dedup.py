"""Near-duplicate vectors by cosine, with one small-world graph per shard of the vectors.

Every vector is looked up in every shard's graph. The beam of a search grows
until vectors below the threshold are in it, and for all searches of a shard
until a sample of them finds what a full comparison does. Equal vectors are
looked up once. There are as many shards as give each core a pair of them, and
more only where a graph would get too large for a task. So the work grows with
the vectors, and with the root of the cluster.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyfacts.llm.components import components
from dailyfacts.llm.small_worlds import SmallWorld
from dailyfacts.llm.storage import stored
from dailyfacts.tables import load

THRESHOLD = 0.95
#: Vectors in a graph, at most.
SHARD = 100_000
BEAM = 32
AUDITED = 2048
RECALL = 0.99
#: Neighbours up to which a search is widened.
WIDEST = 128
_AT_ONCE = 512
#: Vectors compared at a time, times those they're compared with.
_COMPARED = 1 << 22


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its vectors with their ids and how often each occurs, and the graph. Rows come shard by shard."""
    now, held = None, []
    for batch in batches:
        shard = batch["shard"].to_numpy()
        vectors = batch["embedding"].flatten().to_numpy().reshape(len(shard), -1)
        for k in np.unique(shard):
            if held and k != now:
                yield _packed(now, held)
                held = []
            now = k
            held.append((batch["id"].to_numpy()[shard == k], batch["n"].to_numpy()[shard == k], vectors[shard == k]))
    if held:
        yield _packed(now, held)


def _packed(shard: int, parts: list) -> pa.RecordBatch:
    ids, many, vectors = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(ids)
    ids, many, vectors = ids[order], many[order], vectors[order]
    graph = SmallWorld(_unit(vectors))
    graph.vectors = None  # they are sent once, as they were given
    data = [pa.array([pickle.dumps(x)], pa.binary()) for x in ((ids, many, vectors), graph)]
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *data], ["shard", "vectors", "graph"])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


def _links(queries: np.ndarray, vectors: np.ndarray, graph: SmallWorld, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of query and vector with at least this cosine, as far as searches find them, and the queries left over.

    Left over are those with about ``WIDEST`` vectors that near, or all if no beam
    up to that passes the audit: that a sample's links are found.
    """
    near = queries.astype(np.float32)
    loose = threshold - 1e-4
    truth = _sampled_links(near, graph, loose)
    beam = BEAM
    while len(truth[0]) and _found(truth, near, graph, beam) < RECALL * len(truth[0]):
        beam *= 2
        if beam > WIDEST:
            none = np.zeros(0, np.int64)
            return none, none, np.arange(len(queries))
    found, left = [], np.arange(len(queries))
    while len(left) and beam <= WIDEST:
        more = []
        for part in _portions(left, beam):
            rows, alike = graph.search(near[part], beam)
            full = (alike[:, -1] >= loose) & (beam < len(vectors))
            keep = (alike >= loose) & ~full[:, None]
            a, b = np.broadcast_to(part[:, None], rows.shape)[keep], rows[keep]
            same = np.einsum("nd,nd->n", queries[a], vectors[b]) >= threshold
            found.append(np.stack([a[same], b[same]]))
            more.append(part[full])
        left, beam = np.concatenate(more), beam * 2
    return *np.concatenate(found, 1), left


def _portions(queries: np.ndarray, beam: int) -> list[np.ndarray]:
    """``queries`` in parts that are searched at a time."""
    return np.array_split(queries, len(queries) * beam // (_AT_ONCE * BEAM) + 1)


def _sampled_links(queries: np.ndarray, graph: SmallWorld, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a sampled query and a vector that near, of queries with fewer than ``WIDEST``; compared block by block."""
    sample = np.unique(np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int))
    found = [np.zeros((2, 0), np.int64)]
    for part in np.array_split(sample, len(sample) * len(graph.vectors) // _COMPARED + 1):
        alike = queries[part] @ graph.vectors.T >= threshold
        alike[alike.sum(1) >= WIDEST] = False
        row, column = np.nonzero(alike)
        found.append(np.stack([part[row], graph.order[column]]))
    return tuple(np.concatenate(found, 1))


def _found(links: tuple[np.ndarray, np.ndarray], queries: np.ndarray, graph: SmallWorld, beam: int) -> int:
    """How many of ``links`` a search with this beam finds."""
    count, (a, b) = 0, links
    for part in _portions(np.unique(a), beam):
        rows, own = graph.search(queries[part], beam)[0], np.isin(a, part)
        count += int((rows[np.searchsorted(part, a[own])] == b[own, None]).any(1).sum())
    return count


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """For each linked vector of two shards: how many vectors it's linked with there, and the smallest one it can reach.

    A vector in a crowd is compared with the whole other shard, block by block,
    and only its number of links and its group are kept.
    """
    for batch in batches:
        for left, right, links in zip(batch["vectors"], batch["other_vectors"], batch["other_graph"]):
            (ids, many, queries), (other_ids, other_many, vectors), graph = (pickle.loads(x.as_buffer()) for x in (left, right, links))
            queries, vectors = _unit(queries), _unit(vectors)
            graph.vectors = vectors[graph.order].astype(np.float32)
            own = ids[0] == other_ids[0]
            nodes = ids if own else np.sort(np.r_[ids, other_ids])
            at, other_at = np.searchsorted(nodes, ids), np.searchsorted(nodes, other_ids)
            total, top = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
            a, b, crowded = _links(queries, vectors, graph, threshold)
            alone = np.ones(len(vectors), bool)  # whose links with crowded ones aren't counted from their own side
            if own:
                alone[crowded] = False
                a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, (a != b) & alone[b]], axis=1)
            np.add.at(total, at[a], other_many[b])
            np.add.at(total, other_at[b], many[a])
            _join(top, at[a], other_at[b])
            for part in np.array_split(crowded, len(crowded) * len(vectors) // _COMPARED + 1):
                linked = queries[part] @ vectors.T >= threshold
                if own:
                    linked[np.arange(len(part)), part] = False
                total[at[part]] += linked @ other_many
                total[other_at[alone]] += many[part] @ linked[:, alone]
                row, column = np.nonzero(linked)
                _join(top, at[part[row]], other_at[column])
            linked = total > 0
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[top[linked]]), pa.array(total[linked])], ["a", "b", "n"])


def _join(top: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let each a and b, and all that had the same ``top`` as either, share the smaller top."""
    while True:
        one, other = top[a], top[b]
        apart = one != other
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(top, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (top[top] != top).any():
            top[:] = top[top]


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, shard: int = SHARD) -> DataFrame:
    """Links and groups of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id.

    Vectors are linked at a cosine of ``threshold`` or more. Those that are null,
    all zero, or hold a null or non-finite number link with nothing, and neither do
    vectors of different lengths. ``component_id`` is the smallest vec_id reachable.
    Rows without an id are left out of the groups but returned.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    key = F.transform("embedding", lambda x: x + F.lit(0).cast("float"))  # -0 and 0 are equal
    known = vectors.where(sound & F.col("vec_id").isNotNull()).select("vec_id", key.alias("embedding"))
    distinct = stored(known.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vectors")
    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect()
    links, cores = None, vectors.sparkSession.sparkContext.defaultParallelism
    for size, count in sizes:
        shards = max(math.isqrt(2 * cores), -(-count // shard))
        own = distinct.where(F.size("embedding") == size).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        graphs = stored(own.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(_build, "shard int, vectors binary, graph binary"), "graphs")
        others = graphs.select(F.explode(F.sequence("shard", F.lit(shards - 1))).alias("other"), "vectors")
        pairs = others.join(graphs.select(F.col("shard").alias("other"), F.col("vectors").alias("other_vectors"), F.col("graph").alias("other_graph")), "other")
        found = pairs.drop("other").mapInArrow(lambda b: _compare(b, threshold), "a long, b long, n long")
        links = found if links is None else links.union(found)
    if links is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = stored(links, "vector-links")
    groups = distinct.join(components(links), F.col("id") == F.col("node"), "left").join(links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others")), "id", "left")
    groups = groups.select("embedding", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    members = known.join(groups, "embedding").select("vec_id", "n_links", "component_id")
    rest = vectors.where(~F.coalesce(sound & F.col("vec_id").isNotNull(), F.lit(False)))
    return members.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's links and group, and whether it's the one of its group that stays."""
    return near_vectors(load(spark, sf_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
