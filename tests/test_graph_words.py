"""Links, words and the handle graph: SQL where it states the result, brute force elsewhere."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.oracle import assert_same_rows
from tweetlens.plans import graph as G
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL

SQL_CASES = {
    "handle_mention_graph": (G.handle_mention_graph, G.HANDLE_MENTION_GRAPH_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    job, sql = SQL_CASES[name]
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def brute_words(text):
    """The words of a text, read character by character."""
    kind = lambda ch: "L" if unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd" else \
        "M" if unicodedata.category(ch)[0] == "M" else ch
    text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).lower())
    text = re.sub(r"https?://[^ \t\n\x0b\f\r]*", " ", text)
    for mark in "@#":
        kept, i = [], 0
        while i < len(text):
            j = i + 1
            while text[i] == mark and j < len(text) and kind(text[j]) in "LM_":
                j += 1
            kept.append(" " if j > i + 1 else text[i])
            i = j
        text = "".join(kept)
    words, word = [], ""
    for i, ch in enumerate(text + " "):
        inside = kind(ch) == "L" or (word and kind(ch) == "M") or (
            word and ch in "'’" and word[-1] not in "'’" and i + 1 < len(text) and kind(text[i + 1]) in "LM")
        if inside:
            word += ch
        elif word:
            words.append(word)
            word = ""
    return words


def _brute_counts(texts):
    n, tweets = Counter(), defaultdict(set)
    for tid, text in texts:
        for w in brute_words(text):
            n[w] += 1
            tweets[w].add(tid)
    return {w: (n[w], len(tweets[w])) for w in n}


def _edges(spark, tables_dir):
    return [(r.src, r.dst, r.weight) for r in G.handle_mention_graph(spark, tables_dir).collect()]


def _brute_pagerank(edges, d=0.85, tol=1e-10, rounds=100):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {h: i for i, h in enumerate(nodes)}
    n = len(nodes)
    out_w = np.zeros(n)
    for s, _, w in edges:
        out_w[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        flow = np.zeros(n)
        for s, t, w in edges:
            flow[idx[t]] += r[idx[s]] * w / out_w[idx[s]]
        new = (1 - d) / n + d * (flow + r[out_w == 0].sum() / n)
        change = np.abs(new - r).sum()
        r = new
        if change < tol:
            break
    return {h: r[idx[h]] for h in nodes}


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = _edges(spark, sf001)
    want = _brute_pagerank(edges)
    got = {r.handle: r.rank for r in G.handle_pagerank(spark, sf001).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for h, v in want.items():
        assert abs(got[h] - v) < 1e-9


def test_components_match_union_find(spark, sf001):
    edges = _edges(spark, sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t, _ in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for h in list(parent):
        groups[find(h)].append(h)
    want = {h: (min(g), len(g)) for g in groups.values() for h in g}
    got = {r.handle: (r.component, r.size) for r in G.handle_components(spark, sf001).collect()}
    assert got == want
