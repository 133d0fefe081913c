"""The manifest against trees built from their definition. All documents are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tweetlens.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The top of a tree and, for each leaf, its siblings from the bottom up."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += [nodes[j] for j in range(i // 8 * 8, min(i // 8 * 8 + 8, len(nodes))) if j != i]
        nodes = [h("".join(nodes[j:j + 8])) for j in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"en": 5000, None: 9, "é": 1, "de": 64}, {"en": 1}, {"en": 70}])
def test_proofs_match_trees_built_by_definition(spark, sizes):
    rows = [(7 * n + k, None if n % 5 else "s", lang, n, f"Text {n}") for k, lang in enumerate(sizes) for n in range(sizes[lang])]
    docs = spark.createDataFrame(rows, SCHEMA)
    altered = docs.withColumn("text", F.when(F.col("n_chars") % 3 == 0, "other").otherwise(F.col("text")))
    found = {r.doc_id: r for r in manifest.verified(manifest.build(docs), altered.select("doc_id", manifest.leaf(*FIELDS).alias("claimed"))).collect()}
    langs = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r for r in rows if r[2] == lang) for lang in langs]
    trees = [tree([leaf_of(r) for r in group]) for group in groups]
    root, tops = tree([top for top, _ in trees])
    assert len(found) == len(rows)
    for group, (subroot, paths), above in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root) == (leaf_of(row), subroot, root)
            assert r.proof_sha256 == h("".join(path + above))
            assert r.verified == (r.folded_root == root) == (row[3] % 3 != 0)


def test_proofs_of_a_few_documents_fetch_what_they_lack(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                    F.lit(1).alias("n_chars"), F.lit("Text").alias("text"))
    listed = manifest.build(docs)
    claims = docs.where("doc_id in (0, 4, 4095, 4096, 8999)").select("doc_id", manifest.leaf(*FIELDS).alias("claimed"))
    unknown = spark.createDataFrame([(-5, "made up")], "doc_id long, claimed string")
    found = manifest.verified(listed, claims.union(claims.limit(1)).union(unknown)).collect()
    assert len(found) == 6 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert len(manifest._missing(0, {0, 4}, 9000)) == 6 + 7 + 7 + 7 + 2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", 0, ""), (2, "", "en", 0, ""), (3, "s", "en", 1, "x" * 300_000)], SCHEMA)
    docs = docs.withColumn("tree", F.lit(0)).withColumn("claimed", F.lit("clash"))
    claims = docs.select("doc_id", manifest.leaf(*FIELDS).alias("claimed"))
    assert sorted((r.doc_id, r.verified) for r in manifest.verified(manifest.build(docs), claims).collect()) == [
        (1, True), (2, True), (2, True), (3, True)]
    assert manifest.verified(manifest.build(docs.limit(0)), claims).count() == 0
