"""Runs of repeated words, against a search of all periods and places. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from tweetlens.llm.repetitions import Catchers, collapsed, repetition_report, repetitions


def all_runs(words):
    """Every run by definition: for each period, the longest stretches that keep it, smallest period first."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def texts(seed=3, n=400):
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choices("abc", k=rng.randint(0, 9)) + rng.choices("ab", k=rng.randint(1, 20)) * rng.randint(1, 7)
        yield words


def test_runs_match_a_search_of_all_periods():
    cases = list(texts())
    found = list(repetitions(" ".join(w).encode() for w in cases))
    assert len(found) == len(cases) and any(len(runs) > 1 for runs, _ in found)
    for words, (runs, rest) in zip(cases, found):
        expected = all_runs(words)
        assert [tuple(r) for r in runs.tolist()] == expected
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert rest.decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_words_can_be_appended_in_any_portions():
    rng = random.Random(5)
    for words in texts(n=40):
        codes = np.array([ord(w) for w in words], np.int64)
        at_once, by_portions = Catchers(7), Catchers(7)
        at_once.append(codes)
        while len(codes):
            n = rng.randint(1, 9)
            by_portions.append(codes[:n])
            codes = codes[n:]
        assert by_portions.runs().tolist() == at_once.runs().tolist()


def test_very_long_and_constant_texts():
    (runs, rest), (more, _) = repetitions([b"x " * 700_000, b"a b c " * 30])
    assert runs.tolist() == [[0, 700_000, 1]] and rest == b"x"
    assert more.tolist() == [[0, 90, 3]]


def test_report_of_odd_rows(spark):
    # A no-break space is no white space here, so the last text has five words and no run.
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, " \n ", 0), (4, "no no no no no no", 0), (4, "no no no no no no", 0),
                                  (5, "é b é b é b é b c c c c c c", 0), (6, "go go go go go\u00a0go", 0)],
                                 "doc_id long, text string, found int")
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in repetition_report(docs).collect()}
    none = (0, None, None, None, None)
    assert found == {1: none, 2: none, 3: none, 4: (1, 0, 6, 1, 6000), 5: (2, 8, 6, 1, 6000), 6: none}
    assert repetition_report(docs).count() == 7 and repetition_report(docs.limit(0)).count() == 0
    assert sorted(((r.doc_id, r.text) for r in collapsed(docs).collect()), key=str) == [
        (1, None), (2, ""), (3, " \n "), (4, "no"), (4, "no"), (5, "é b c"), (6, "go go go go go\u00a0go")]
