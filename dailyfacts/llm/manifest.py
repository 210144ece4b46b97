"""A dataset's contents as one digest, with a short proof for every row.

Rows are the leaves of hash trees, one tree per partition of the dataset, and
the trees' own digests are the leaves of one more tree, whose digest is the
manifest's root. Anyone who knows the root can check a single row against it
with the digests beside its path.

Stored are records of the form digest -> children, each covering ten levels
of a tree at most. A proof is read top down: from the root, the digits of a
row's place tell which child to take in each record, and the digests that
aren't taken are collected. Reversed, they lead from the row to the root.

Digests are SHA-256 in lowercase hex; a node's is that of its children's text,
joined. A node without a neighbour is hashed alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailyfacts.llm.numbering import numbered
from dailyfacts.llm.storage import stored

#: Levels of a tree in one record, which so has up to 1,024 children.
LEVELS = 10
WIDTH = 1 << LEVELS
EMPTY = sha256(b"").hexdigest()


class Manifest(NamedTuple):
    """``root`` digest; ``leaves`` with their tree and place; ``partitions``, the trees' own places and digests.

    ``records`` has a table for each ten levels of the partitions' trees,
    lowest first, and ``upper`` those of the tree above them.
    """

    root: str
    leaves: DataFrame
    partitions: DataFrame
    records: list[DataFrame]
    upper: list[DataFrame]


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value's length and text, or a dash for null, so that no two rows read the same."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def build(rows: DataFrame, partition: str, order: str) -> Manifest:
    """The manifest of ``rows``, whose digests are in column ``leaf``.

    Leaves are ordered by ``order`` within their ``partition``, and partitions
    by name, nulls first in both; rows of equal order go by digest. The root of
    an empty table is the digest of an empty text. All columns of ``rows`` are
    kept in the leaves' column ``row``.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    named = rows.select(name.alias("tree"), F.col(order).alias("order"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    leaves = stored(numbered(named, ["tree"], ["order", "digest"]).drop("order"), "leaves")
    records, tops = _grow(leaves.select("tree", "place", "of", "digest"))
    partitions = stored(numbered(tops.select(F.lit("").alias("forest"), "tree", "digest"), ["forest"], ["tree"]), "partitions")
    upper, top = _grow(partitions.select(F.col("forest").alias("tree"), "place", "of", "digest"))
    root = top.first()
    return Manifest(root.digest if root else EMPTY, leaves, partitions, records, upper)


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Records of ever higher nodes (tree, place, of, digest), until each tree has a single one; then those."""
    records = []
    while (nodes.agg(F.max("of")).first()[0] or 0) > 1 or not records:
        groups = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("place"), "of").agg(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"))
        # A tree that fits in one record ends there; in a larger one every record is ten levels high.
        height = F.when(F.col("of") > WIDTH, LEVELS).otherwise(F.ceil(F.log2("of"))).cast("int")
        level = groups.withColumn("height", height)
        level = level.withColumn("digest", F.element_at(F.element_at(_levels(F.col("children"), F.col("height")), -1), 1))
        records.append(stored(level, "records"))
        nodes = records[-1].select("tree", "place", F.ceil(F.col("of") / WIDTH).alias("of"), "digest")
    return records, nodes


def _levels(children: Column, height: Column) -> Column:
    """The digests of a record's levels, from its children up to its own."""

    def above(levels: Column, _: Column) -> Column:
        low = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(1), F.size(low), F.lit(2))
        return F.concat(levels, F.array(F.transform(pairs, lambda n: F.sha2(F.concat(F.get(low, n - 1), _at(low, n)), 256))))

    return F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height), F.array(children), above)


def _at(level: Column, index: Column) -> Column:
    return F.coalesce(F.get(level, index), F.lit(""))


def prove(manifest: Manifest, wanted: DataFrame) -> DataFrame:
    """What proves each wanted leaf: its ``digest``, ``subroot`` (its partition's digest) and ``path``.

    ``wanted`` are rows of the manifest's leaves, each once at most; their
    ``place`` and ``row`` are returned too. The path leads from the leaf to the
    root: each step has the digest beside it on the ``left`` or ``right``, and
    empty texts where there is none.
    """
    asked = wanted.select("tree", "place", "row")
    trees = manifest.partitions.join(asked.select("tree").distinct(), "tree").select(F.col("forest").alias("tree"), "place", F.struct("tree").alias("row"))
    start = manifest.upper[-1].select("tree", "place", "digest", _no_steps().alias("path"), F.lit("").alias("subroot"))
    tops = _descend(start, manifest.upper, trees)
    tops = tops.select("row.tree", F.lit(0).cast("long").alias("place"), "digest", "path", F.col("digest").alias("subroot"))
    return _descend(tops, manifest.records, asked).select("place", "row", "digest", "subroot", F.reverse("path").alias("path"))


def _no_steps() -> Column:
    return F.array().cast("array<struct<left: string, right: string>>")


def _descend(nodes: DataFrame, records: list[DataFrame], wanted: DataFrame) -> DataFrame:
    """From the tops of trees to the ``wanted`` places in them, ten levels at a time, adding the steps to ``path``."""
    for level in reversed(range(len(records))):
        if level:
            asked = wanted.select("tree", F.shiftright("place", LEVELS * level).alias("place"), F.struct("tree").alias("row")).distinct()
        else:
            asked = wanted
        groups = asked.groupBy("tree", F.shiftright("place", LEVELS).alias("place")).agg(F.collect_list(F.struct("place", "row")).alias("asked"))
        known = records[level].groupBy("digest").agg(F.first(F.struct("children", "height")).alias("record"))  # equal records are one
        found = nodes.join(groups, ["tree", "place"]).join(known, "digest")

        def taken(levels: Column) -> Column:
            return F.transform("asked", lambda one: F.struct(one["place"], one["row"], _steps(levels, one["place"]).alias("steps"), F.get(F.get(levels, F.lit(0)), _digit(one["place"])).alias("digest")))

        # The levels are worked out once for a record, as the only element of an array, and not for each leaf.
        levels = _levels(F.col("record.children"), F.col("record.height"))
        below = F.explode(F.flatten(F.transform(F.array(levels), taken))).alias("one")
        nodes = found.select("tree", "path", "subroot", below).select("tree", "one.place", "one.digest", F.concat("path", "one.steps").alias("path"), "subroot", "one.row")
        if level:
            nodes = nodes.drop("row")
    return nodes


def _digit(place: Column) -> Column:
    return place.bitwiseAND(F.lit(WIDTH - 1)).cast("int")


def _steps(levels: Column, place: Column) -> Column:
    """The digests not taken on the way down a record, from its top."""

    def beside(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", _digit(place), height)
        odd = at % 2 == 1
        return F.struct(F.when(odd, _at(level, at - 1)).otherwise("").alias("left"), F.when(odd, "").otherwise(_at(level, at + 1)).alias("right"))

    return F.reverse(F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf of this digest and the digests beside its path lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all those beside a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
