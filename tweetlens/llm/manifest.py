"""A manifest of a data set that proves which documents it holds, and that none was altered.

Every document is a leaf of its group's Merkle tree, and the trees' tops are the leaves of one more
tree, whose top is the root. The proofs of many documents share most of their nodes: each block
of leaves works out which nodes it can't derive itself, fetches these once, and then builds all
its proofs on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlens.session import fresh_dir

#: Nodes that are hashed together.
FAN_OUT = 8
#: Leaves proven together. A block of this size that is asked for as a whole derives its lower four levels.
BLOCK = FAN_OUT ** 4
#: The tree over the tops of all groups; groups are numbered from 0.
TOP = -1
PROOF = "proof array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """``leaves`` has ``doc_id, leaf`` and the leaf's place ``tree, i``; ``nodes`` all other nodes as
    ``tree, level, i, hash``. Trees have ``n`` leaves, and there are ``n_groups`` groups."""

    leaves: DataFrame
    nodes: DataFrame
    n_groups: int


def leaf(*fields: str) -> Column:
    """The hash of a row's fields: each is preceded by its length in bytes, so no two rows look alike."""
    text = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _stored(rows: DataFrame) -> DataFrame:
    folder = fresh_dir(rows.sparkSession, "manifest")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _grown(nodes: DataFrame, size: int) -> list[DataFrame]:
    """The levels of trees from their leaves ``tree, i, n, hash`` up; the largest tree has ``size`` leaves."""
    levels = [nodes]
    while size > 1:
        children = F.array_sort(F.collect_list(F.struct("i", "hash")))
        levels.append(_stored(
            levels[-1].where("n > 1").groupBy("tree", F.floor(F.col("i") / FAN_OUT).alias("i"), F.ceil(F.col("n") / FAN_OUT).alias("n"))
            .agg(F.sha2(F.array_join(F.transform(children, lambda c: c["hash"]), ""), 256).alias("hash"))))
        size = -(-size // FAN_OUT)
    return levels


def build(docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang") -> Manifest:
    """Hash ``fields`` of all documents and build the trees, one for each value of ``group``.

    Leaves are in order of ``doc_id``, and groups in byte order of their value, null first. Where a
    ``doc_id`` repeats within a group, the row with the smallest hash is listed. Groups should be few: their numbers
    are worked out in one task. An empty table gives a manifest without nodes.

    Leaves are dealt to tasks by ranges of group and ``doc_id``, so a group of any size is
    spread over many tasks. The place of a leaf is its place in its task's rows plus what earlier tasks hold."""
    at = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sorted_ = _stored(docs.select(F.col(group).alias("group"), "doc_id", leaf(*fields).alias("leaf"))
                      .repartitionByRange("group", "doc_id").groupBy("group", "doc_id").agg(F.min("leaf").alias("leaf"))
                      .sortWithinPartitions("group", "doc_id").withColumn("row", F.monotonically_increasing_id())
                      .withColumn("part", F.shiftright("row", 33)))
    parts = sorted_.groupBy("group", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    groups = (parts.groupBy("group").agg(F.sum("rows").alias("n"))
              .withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("group"))).cast("long") - 1))
    places = _stored(parts.withColumn("before", F.coalesce(F.sum("rows").over(at), F.lit(0)))
                     .join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
                     .select(F.col("group").alias("of"), F.col("part").alias("of_part"), (F.col("before") - F.col("first")).alias("moved"), "n", "tree"))
    leaves = (sorted_.join(places, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
              .select("doc_id", "tree", (F.col("row") + F.col("moved")).alias("i"), "n", "leaf"))
    n_groups, largest = places.agg(F.count_distinct("tree"), F.max("n")).first()

    in_groups = _grown(leaves.select("tree", "i", "n", F.col("leaf").alias("hash")), largest or 0)
    tops = reduce(DataFrame.union, (level.where("n = 1") for level in in_groups))
    above = _grown(_stored(tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("i"),
                                       F.lit(n_groups).cast("long").alias("n"), "hash")), n_groups)
    nodes = [level.select("tree", F.lit(k).alias("level"), "i", "hash") for levels in (in_groups, above) for k, level in enumerate(levels)]
    return Manifest(leaves, reduce(DataFrame.union, nodes[1:]), n_groups)


def _children(parent: int, n: int) -> range:
    return range(parent * FAN_OUT, min((parent + 1) * FAN_OUT, n))


def _levels(known: set[int], n: int) -> list[tuple[int, list[int], int]]:
    """For each level of a tree of ``n`` leaves up to its top: the level, the parents above ``known`` and the level's size."""
    levels = []
    while n > 1:
        parents = sorted({i // FAN_OUT for i in known})
        levels.append((len(levels), parents, n))
        known, n = set(parents), -(-n // FAN_OUT)
    return levels


def _missing(tree: int, known: set[int], n: int) -> list[tuple[int, int, int]]:
    """``tree, level, i`` of the nodes that proofs of the leaves ``known`` need and can't be derived from these."""
    missing = []
    for level, parents, size in _levels(known, n):
        missing += [(tree, level, i) for p in parents for i in _children(p, size) if i not in known]
        known = set(parents)
    return missing


def _climbed(tree: int, known: dict[int, str], n: int, fetched: dict[tuple[int, int, int], str]) -> tuple[list[dict[int, str]], str]:
    """The nodes on each level that proofs of the leaves ``known`` need, and the top of the tree."""
    levels = []
    for level, parents, size in _levels(set(known), n):
        levels.append({i: known.get(i) or fetched[tree, level, i] for p in parents for i in _children(p, size)})
        known = {p: sha256("".join(levels[-1][i] for i in _children(p, size)).encode()).hexdigest() for p in parents}
    return levels, known[min(known)]


def proofs(manifest: Manifest, claims: DataFrame) -> DataFrame:
    """``doc_id, claimed, leaf, subroot, root, proof`` for each row ``doc_id, claimed`` of documents in the manifest.

    ``leaf`` is the document's own hash in the manifest. A proof leads from it to the root: each step has the hashes before
    and after it among the nodes hashed together, joined as text. Any part of the documents can be asked for."""
    n_groups = manifest.n_groups
    wanted = _stored(claims.select("doc_id", "claimed").join(manifest.leaves, "doc_id")
                     .withColumn("block", F.floor(F.col("i") / BLOCK)))

    def missing(block: pd.DataFrame) -> pd.DataFrame:
        tree, n = int(block["tree"].iloc[0]), int(block["n"].iloc[0])
        rows = _missing(tree, set(block["i"].tolist()), n) + _missing(TOP, {tree}, n_groups)
        return pd.DataFrame(rows, columns=["tree", "level", "i"]).assign(for_tree=tree, for_block=block["block"].iloc[0])

    def expanded(block: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame(columns=["doc_id", "claimed", "leaf", "subroot", "root", "proof"])
        tree, n = int(block["tree"].iloc[0]), int(block["n"].iloc[0])
        fetched = dict(zip(zip(nodes["tree"].tolist(), nodes["level"].tolist(), nodes["i"].tolist()), nodes["hash"]))
        below, subroot = _climbed(tree, dict(zip(block["i"].tolist(), block["leaf"])), n, fetched)
        above, root = _climbed(TOP, {tree: subroot}, n_groups, fetched)

        @cache
        def steps(in_top: bool, level: int, i: int) -> list[dict[str, str]]:
            levels = above if in_top else below
            if level == len(levels):
                return [] if in_top else steps(True, 0, tree)
            first, nodes_ = i // FAN_OUT * FAN_OUT, levels[level]
            step = {"before": "".join(nodes_[j] for j in range(first, i)),
                    "after": "".join(nodes_[j] for j in range(i + 1, first + FAN_OUT) if j in nodes_)}
            return [step, *steps(in_top, level + 1, i // FAN_OUT)]

        return pd.DataFrame({"doc_id": block["doc_id"], "claimed": block["claimed"], "leaf": block["leaf"], "subroot": subroot,
                             "root": root, "proof": [steps(False, 0, i) for i in block["i"].tolist()]})

    needed = wanted.select("tree", "n", "i", "block").groupBy("tree", "block").applyInPandas(
        missing, "tree long, level int, i long, for_tree long, for_block long")
    leaves = manifest.leaves.select("tree", F.lit(0).alias("level"), "i", F.col("leaf").alias("hash"))
    fetched = needed.join(manifest.nodes.union(leaves), ["tree", "level", "i"])
    return (wanted.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block"))
            .applyInPandas(expanded, f"doc_id {wanted.schema['doc_id'].dataType.simpleString()}, claimed string, leaf string, "
                                     f"subroot string, root string, {PROOF}"))


def folded(claimed: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, claimed, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verified(manifest: Manifest, claims: DataFrame) -> DataFrame:
    """Whether the data set of the manifest holds each document as claimed, one row per row ``doc_id, claimed``:
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``claimed`` is the :func:`leaf` of the document as somebody holds it. ``folded_root`` is computed from it and
    the siblings on its way up, whose hashes ``proof_sha256`` sums up. Documents that the manifest doesn't list are left
    out: there is nothing to prove them with."""
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return (proofs(manifest, claims)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded(F.col("claimed"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
