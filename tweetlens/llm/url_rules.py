"""Allow and block rules for web addresses, applied by a sort-merge range join.

With the labels of its host turned round, a rule such as ``example.com/en/`` becomes a key,
``com.example//en/``, and fits exactly those addresses whose key starts with it: an interval in
sort order. An address is looked up once for its host and once for each parent domain. Rules and
addresses are sorted together, and a single sweep keeps the stack of rules it is inside of.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.sources.tables import load

#: Which languages to take from which domains, as ``host, path, verdict``.
LANGUAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                  ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Keys looked at per partition to place the bounds between partitions.
SAMPLED = 20
#: Sorts after every character that can follow in a key.
LAST = "\U0010FFFF"


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; else an empty string."""
    return _lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; else an empty string."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, least: Column | int, most: Column | int) -> Column:
    """The keys of a path under a host's last ``least`` to ``most`` labels. A host has no slash, so one ends it."""
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.transform(F.sequence(F.lit(least), F.least(F.size(labels), F.lit(most))),
                       lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("/"), path))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The innermost rule around each address; rows come sorted by part and key, rules before addresses."""
    inside, current = [], None
    for batch in batches:
        found = []
        for part, key, rule, host, path in zip(batch["part"], batch["key"], batch["rule"], batch["host"], batch["path"]):
            if part != current:
                inside, current = [], part
            while inside and not key.startswith(inside[-1][0]):
                inside.pop()
            if rule is not None:
                inside.append((key, rule))
            elif inside:
                found.append((host, path, inside[-1][1]))
        yield pd.DataFrame(found, columns=["host", "path", "rule"])


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` of the longest rule that fits each distinct address; others are left out.

    Both sides are dealt to parts by key, so that a domain with most of the addresses is spread
    over many tasks; a rule goes to every part that its interval touches. Where many addresses
    share one key, several parts share that key."""
    spark = addresses.sparkSession
    text = F.concat("host", "path")
    rules = (rules.select(_lower(F.col("host")).alias("host"), "path", "verdict").where("host IS NOT NULL AND path IS NOT NULL")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(_keys(F.col("host"), F.col("path"), F.size(F.split("host", r"\.", -1)), 1 << 30)[0].alias("key"),
                     F.size(F.split("host", r"\.", -1)).alias("labels"),
                     F.to_json(F.struct(F.length(text).alias("n"), F.length("host").alias("h"), text.alias("rule"), "verdict")).alias("rule")))
    labels = rules.agg(F.max("labels")).first()[0] or 0
    addresses = addresses.select("host", "path").distinct()
    looked_up = addresses.where(F.lit(labels > 0)).select("host", "path", F.explode(_keys(F.col("host"), F.col("path"), 1, labels)).alias("key"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = looked_up.select("key").orderBy(F.xxhash64("key", "host")).limit(SAMPLED * n_parts).collect()
    bounds = sorted(r["key"] for r in sample)[SAMPLED // 2::SAMPLED]

    def part(keys: pd.Series, salts: pd.Series) -> pd.Series:
        spans = ((bisect_left(bounds, k), bisect_right(bounds, k), s) for k, s in zip(keys, salts))
        return pd.Series([a + s % (b - a + 1) for a, b, s in spans], dtype="int32")

    def parts(keys: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(bounds, k), bisect_right(bounds, k + LAST) + 1)) for k in keys])

    dealt = (looked_up.select(F.pandas_udf(part, "int")("key", F.xxhash64("host")).alias("part"), "key",
                              F.lit(None).cast("string").alias("rule"), "host", "path")
             .union(rules.select(F.explode(F.pandas_udf(parts, "array<int>")("key")), "key", "rule", F.lit(""), F.lit(""))))
    rule = "n int, h int, rule string, verdict string"
    return (dealt.repartition("part").sortWithinPartitions("part", "key", F.col("rule").isNull())
            .mapInPandas(_sweep, "host string, path string, rule string")
            .groupBy("host", "path").agg(F.max(F.from_json("rule", rule)).alias("longest"))
            .select("host", "path", "longest.rule", "longest.verdict"))


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """All rows and columns of ``pages`` plus ``host, path, rule, verdict``, judged by ``url``.

    A rule fits its host and all subdomains, if the path starts with the rule's. Of several, the
    one whose host and path are longest together counts (ties: the longer host), and of equal
    rules the greater verdict, so "block" beats "allow". Pages without a fitting rule, such as
    those with no ``url`` or no ``://`` in it, get the verdict ``otherwise`` and a null ``rule``.
    Rules without host or path are ignored. Repeated rows stay repeated, and input columns named
    like the new ones are replaced."""
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    addressed = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return (addressed.join(fitting_rules(addressed, rules), ["host", "path"], "left")
            .select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of :data:`LANGUAGE_RULES` on every web page."""
    rules = spark.createDataFrame(LANGUAGE_RULES, "host string, path string, verdict string")
    return judged(load(spark, tables_dir, "pages", "page_id", "url"), rules).drop("url")


LANGUAGE_VERDICTS_SQL = r"""
WITH p AS (
  SELECT page_id, coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
r(h, p, verdict) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
                            ('net', '/es/', 'block'), ('net', '/fr/', 'block'))
SELECT page_id, host, path,
       (SELECT max_by(h || r.p, length(h || r.p)) FROM r WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, r.p)) AS rule,
       coalesce((SELECT max_by(verdict, length(h || r.p)) FROM r
                 WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, r.p)), 'allow') AS verdict
FROM p
"""
