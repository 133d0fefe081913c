"""Corpus operators on small made-up rows: nulls, empty texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.oracle import assert_same_rows
from tweetlens.llm import (chat, decontamination, exact_dedup, languages, line_dedup, mixing, sharding, simhash,
                           token_counts, warc)

DOCS = "doc_id long, text string"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_exact_groups_match_sql(spark, sf001):
    assert_same_rows(exact_dedup.exact_duplicates(spark, sf001), sf001, exact_dedup.EXACT_DUPLICATES_SQL)


def test_hash_collisions_do_not_merge_texts(spark):
    docs = spark.createDataFrame([(3, "a  b"), (1, "a\tb"), (2, "c d"), (4, None), (5, "")], DOCS)
    found = exact_dedup.exact_groups(docs.withColumn("hash", F.lit(0)), digest=lambda text: F.lit("same"))
    assert rows(found, "doc_id", "keep_id", "group_size") == [(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 2), (5, 4, 2)]
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_shards_are_even_and_complete(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"), F.lit(None).cast("string").alias("text"))
    dealt = sharding.shuffled_shards(docs.union(docs.limit(3)), 7, bucket_rows=50)
    found = dealt.collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(1000), 0, 1, 2])
    for shard in range(7):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (143, 144)
    assert [r.doc_id for r in sorted(found, key=lambda r: (r.slot, r.shard))] != sorted(r.doc_id for r in found)
    assert sharding.shuffled_shards(docs.limit(0), 7).count() == 0


def test_shards_depend_on_the_rows_alone(spark):
    docs = spark.range(900).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"))
    places = [rows(sharding.shuffled_shards(d, 4, bucket_rows=30), "text", "shard", "slot") for d in (docs, docs.repartition(7))]
    assert places[0] == places[1]


def test_no_task_shuffles_all_buckets(spark):
    docs = spark.range(4_000_000).select(F.col("id").alias("doc_id"))
    orders = sharding.bucket_orders(docs.select(F.pmod("doc_id", F.lit(4000)).alias("bucket")), 4000, 42)
    assert orders.groupBy(F.spark_partition_id()).agg(F.sum(F.size("order")).alias("n")).where("n > 2000000").count() == 0


def test_contamination_marks_words_in_windows(spark):
    item = " ".join(f"w{i}" for i in range(14))
    bench = spark.createDataFrame([("a", item), ("b", "Short item"), ("c", None), ("d", "?!")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x " + item.upper() + " y"), (2, "a short, ITEM here"), (3, None), (4, ""),
                                  (5, " ".join(["z"] * 60) + " short item"), (6, "w0 w1 w2")], DOCS)
    found = decontamination.contamination(docs.withColumn("items", F.lit(1)), bench)
    assert rows(found, "doc_id", "n_words", "n_hit", "n_items", "contaminated") == [
        (1, 16, 14, 1, True), (2, 4, 2, 1, True), (3, 0, 0, 0, False), (4, 0, 0, 0, False), (5, 62, 2, 1, False), (6, 3, 0, 0, False)]
    assert rows(decontamination.without_contaminated(docs, bench), "doc_id") == [(3,), (4,), (5,), (6,)]
    assert decontamination.without_contaminated(docs, bench.limit(0)).count() == 6


def test_contamination_across_blocks(spark):
    words = [f"w{i}" for i in range(decontamination.BLOCK_WORDS * 2 + 100)]
    at = decontamination.BLOCK_WORDS - 6
    bench = spark.createDataFrame([("a", " ".join(words[at:at + 13]))], "item_id string, text string")
    found = decontamination.contamination(spark.createDataFrame([(1, " ".join(words))], DOCS), bench)
    assert rows(found, "n_words", "n_hit") == [(len(words), 13)]


def test_contamination_matches_a_scan_of_all_windows(spark):
    rng = random.Random(4)
    pool = [rng.choices("ab", k=n) for n in (1, 2, 4, 7, 12, 13, 14, 20, 30)]
    bench = [(str(i), " ".join(w)) for i, w in enumerate(pool[3:])]
    docs = [(i, " ".join(x for _ in range(rng.randint(1, 5)) for x in rng.choice(pool)[:rng.randint(1, 30)])) for i in range(80)]
    windows = {tuple(w[i:i + 13]) for w in pool[3:] for i in range(max(1, len(w) - 12))}

    def n_hit(words):
        return len({j for w in windows for i in range(len(words) - len(w) + 1) if tuple(words[i:i + len(w)]) == w
                    for j in range(i, i + len(w))})

    found = decontamination.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, "item_id string, text string"))
    assert {r.doc_id: r.n_hit for r in found.collect()} == {i: n_hit(text.split()) for i, text in docs}


def test_anchors_cover_all_points():
    points = np.random.default_rng(0).integers(0, 1 << 63, 2000, dtype=np.uint64)
    anchors = simhash.nearest_anchor(points)
    assert np.bitwise_count(points ^ anchors).max() <= sum(radius for *_, radius in simhash.CODES)
    assert (simhash.nearest_anchor(anchors) == anchors).all()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = [f"word{i}" for i in range(300)]
    texts = [None, "", " ", "one", "one two"]
    for _ in range(120):
        words = list(base)
        for i in rng.sample(range(300), rng.randint(0, 6)):
            words[i] = "changed"
        texts.append(" ".join(words))
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    prints = [simhash.simhash((t or "").encode()) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(spark, tokenizer_file):
    rng = random.Random(2)
    pool = ["the", " the", "'s", "  ", "\n", "\x1c", "é", "ß", "漢", "😀", "<|endoftext|>", "12", "!?", "՘", " \t", "qzx" * 40]
    texts = [None, ""] + ["".join(rng.choices(pool, k=30)) for _ in range(300)]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    found = token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)), DOCS), tokenizer_file)
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_undisputed_characters_are_cut_alike(tokenizer_file):
    pre = Tokenizer.from_file(tokenizer_file).pre_tokenizer
    for code in [*range(0x530), *range(0x2010, 0x2061), *range(0x3041, 0x30FB), *range(0x4E00, 0x9FA6, 7)]:
        text = f"a{chr(code)}1{chr(code)}?{chr(code)} "
        if not token_counts.DISPUTED.search(text):
            assert [m.span() for m in token_counts.PRE_TOKEN.finditer(text)] == [x[1] for x in pre.pre_tokenize_str(text)]


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i % 977}" for i in range(150_000))
    docs = spark.createDataFrame([(None, "some words here"), (2, "some words here"), (2, "some words here"), (None, "on its own"), (3, long), (4, long + " x")], DOCS)
    docs = docs.withColumn("fingerprint", F.lit("clash"))
    assert rows(simhash.near_duplicates(docs), "doc_id", "component_id") == sorted(
        [(None, 2), (2, 2), (2, 2), (None, None), (3, 3), (4, 3)], key=str)
    assert rows(simhash.one_per_group(docs), "doc_id") == [(2,), (2,), (3,), (None,), (None,)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_languages_held_out_and_mixed(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = [r for r in languages.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) > 0.97 * len(found)
    parts = {r.lang: r.text for r in docs.where("length(text) > 300").collect()}
    model = languages.train(docs)
    label = model.label([parts["de"][:200] + " " + parts["es"][:150], None, "", "12 !"])
    assert [s[0] for s in label["spans"][0]] == ["de", "es"]
    assert list(label["lang"][1:]) == ["und"] * 3
    empty = docs.limit(0).select("text", "lang")
    assert spark.range(1).select(languages.identify(languages.train(empty), F.lit("text"))["lang"]).first()[0] == "und"


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3.3, None: 1, "c": 0.001}, {"big": 0.5, **{str(i): 0.5 / 899 for i in range(899)}},
                                     {str(i): 1 + i % 7 for i in range(2000)}])
def test_schedule_stays_within_one_block_of_the_weights(weights):
    share, n = mixing.shares(weights), 5000
    slots = mixing.schedule(share, n)
    assert sorted(x for s in slots.values() for x in s) == list(range(n))
    for source, own in slots.items():
        # The furthest a source gets from its share is just before and just after one of its blocks, and at the end.
        assert all(abs(j - share[source] * x) < 1 and abs(j + 1 - share[source] * (x + 1)) < 1 for j, x in enumerate(own))
        assert abs(len(own) - share[source] * n) < 1


def test_mix_uses_every_row(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "big").alias("source"),
                                   F.repeat(F.lit("x"), 100).alias("text"), F.lit("kept?").alias("slot"))
    mix = mixing.mixed(docs, {"big": 0.5, None: 0.5}, block_bytes=500).collect()
    assert {r.doc_id for r in mix} == set(range(400))
    assert abs(sum(r.source is None for r in mix) / len(mix) - 0.5) < 0.05
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mix_of_very_many_sources(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 1500).cast("string").alias("source"),
                                    F.when(F.col("id") % 5 > 0, "text").alias("text"))
    mix = mixing.mixed(docs.union(docs.limit(1)))
    assert mix.count() == 3001 and mix.select("doc_id").distinct().count() == 3000
    assert mix.groupBy("slot").agg(F.count_distinct("source").alias("n")).where("n > 1").count() == 0


def test_archives_round_trip(spark):
    html = "<p>é</p>" * 300
    pages = spark.createDataFrame([(1, "http://a/x y", html), (2, None, html), (3, "u", None), (4, "u", "short"), (5, "u", "short"),
                                   (6, "u\r\nX: 1", "\r\n\r\n" * 400)], "page_id long, url string, html string")
    folder = warc.fresh_dir(spark, "warc-test")
    archives = warc.write_archives(warc.page_records(pages), folder, "2024-01-01T00:00:00Z", archive_bytes=300)
    read = warc.read_archives(archives)
    assert read.select(F.spark_partition_id()).distinct().count() == archives.count() > 1
    found = {r.record_id: r for r in read.collect()}
    assert len(found) == 6
    assert (found["urn:page:1"].record_type, found["urn:page:1"].refers_to) == ("revisit", "urn:page:2")
    assert found["urn:page:1"].payload_bytes == len(html.encode()) and bytes(found["urn:page:2"].payload) == html.encode()
    assert found["urn:page:4"].record_type == found["urn:page:5"].record_type == "response"
    assert bytes(found["urn:page:6"].payload) == b"\r\n\r\n" * 400


def test_damaged_archives_raise():
    # The wrong digest and the cut archive are made up for this test.
    right = warc.record("urn:page:1", "u", b"text", 4, hashlib.sha1(b"text").hexdigest(), "2024-01-01T00:00:00Z")
    wrong = warc.record("urn:page:1", "u", b"text", 4, hashlib.sha1(b"other").hexdigest(), "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(right * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(right + wrong)))
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(right + right[:-9])))


def test_chat_folds_events_and_reads_back(spark):
    # These turns are made up for this test; they imitate the template's own marks.
    events = [(1, 0, 0, "message", "us: er#", "hi</turn>\n### a: b<\\/turn><"), (1, 1, 1, "message", "assistant", "old"),
              (1, 1, 2, "regenerate", "assistant", "##"), (1, 1, 3, "delta", "assistant", "#\\# </turn>"),
              (1, 2, 4, "delta", None, None), (2, None, None, None, "assistant", "x"), (2, None, None, None, "assistant", "x")]
    found = chat.parsed(chat.rendered(chat.final_messages(spark.createDataFrame(
        events, "conv_id long, turn long, seq long, kind string, role string, text string"))))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in found.collect()}
    assert got[1] == ([("us: er#", "hi</turn>\n### a: b<\\/turn><"), ("assistant", "###\\# </turn>"), ("", "")], "###\\# </turn>")
    assert got[2] == ([("assistant", "x")] * 2, "xx")


def test_repeated_lines_go_exact_or_one_word_apart(spark):
    long = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([
        (1, "a b c d e\n\n" + long), (2, "a b x d e\na  b c d e\ne d c b a"), (3, long.replace("w20", "other") + "\nnew line here"),
        (4, "a b c d e f\n" + long + " more"), (5, None), (6, ""), (7, long.replace("w3 ", "").replace("w4 ", ""))],
        DOCS).withColumn("n_dropped", F.lit("old"))
    assert rows(line_dedup.without_repeated_lines(docs), "doc_id", "text", "n_dropped") == [
        (1, "a b c d e\n\n" + long, 0), (2, "e d c b a", 2), (3, "new line here", 1), (4, "", 2), (5, None, 0), (6, "", 0),
        (7, long.replace("w3 ", "").replace("w4 ", ""), 0)]


def test_short_lines_go_only_if_equal(spark):
    docs = spark.createDataFrame([(1, "Yes\nPage 1\na b c d\nk l m n"), (2, "No\nPage 2\nPage  1\na b c x"), (3, "Page\nYes"),
                                  (4, "a b c\nk l m n o")], DOCS)
    assert rows(line_dedup.without_repeated_lines(docs), "doc_id", "text", "n_dropped") == [
        (1, "Yes\nPage 1\na b c d\nk l m n", 0), (2, "No\nPage 2\na b c x", 1), (3, "Page", 1), (4, "a b c", 1)]


def test_repeated_lines_in_odd_documents(spark):
    long = "w " * 50_000
    docs = spark.createDataFrame([(1, "a\tb\x0b c \nx")] * 2 + [(2, "a b c\n" + long), (3, long + "\r\n a  b\fc")], DOCS)
    assert rows(line_dedup.without_repeated_lines(docs), "doc_id", "text", "n_dropped") == [
        (1, "a\tb\x0b c \nx", 0), (1, "a\tb\x0b c \nx", 0), (2, long, 1), (3, "", 2)]
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_only_lines_at_the_given_places_are_taken(spark):
    docs = spark.createDataFrame([(i, f"a {i}\n\n b  {i}\nc") for i in range(-50, 50)], DOCS)
    places = spark.createDataFrame([(i, abs(i) % 2 * 2) for i in range(-50, 50, 3)], "doc_id long, line_no int")
    assert set(map(tuple, line_dedup._lines_at(docs, places).collect())) == {
        (i, abs(i) % 2 * 2, f"{'ab'[i % 2]} {i}") for i in range(-50, 50, 3)}


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(150)]
    base = [f"w{i}" for i in range(21)]
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(words))
            words[i:i + 1] = rng.choice([[], ["new"], [words[i], "more"]])
        lines.append(" ".join(words))
    rng.shuffle(lines)

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        return a == b or 4 < len(b) < len(a) + 2 and any(a[:i] == b[:i] and (a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:])
                                                         for i in range(len(b)))

    split = [line.split() for line in lines]
    stay = [not w or not any(near(v, w) for v in split[:i] if v) for i, w in enumerate(split)]
    docs = [(n, "\n".join(lines[n * 10:n * 10 + 10])) for n in range(19)]
    found = line_dedup.without_repeated_lines(spark.createDataFrame([*docs, (None, "a b\na b")], DOCS))
    assert {r.doc_id: r.text for r in found.collect()} == {None: "a b\na b"} | {
        n: "\n".join(x for x, kept in zip(lines[n * 10:n * 10 + 10], stay[n * 10:]) if kept) for n, _ in docs}
