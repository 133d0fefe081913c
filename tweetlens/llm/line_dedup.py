"""Line deduplication: drop lines that repeat an earlier one, exactly or but for one word in five or more.

Near copies are found over their deletion neighbourhoods. Two lines are one edit apart (a word
replaced, added or left out) only if they agree once a word is taken out, so every line emits
hashed keys of itself without each of its words, and lines that share a key are verified.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.llm.exact_dedup import one_spaced
from tweetlens.session import fresh_dir
from tweetlens.sources.tables import load

#: Words that the longer of two lines must have for one word edit to leave them near copies: they
#: are 0.8 similar then. In shorter lines one word makes another line, as in "Page 1" and "Page 2".
NEAR_WORDS = 5


#: White space inside a line, and the kinds of it that are not a plain space.
BLANKS = " \t\x0b\f\r"
#: Bitmaps that mark lines by the hash of their document. Spark's bitmaps take 4 KB each, so all of them take 8 MB.
BITMAPS = 2048


def _tidy(line: Column) -> Column:
    """The line with single spaces, and none at its ends. Only lines that need it go through the pattern."""
    line = F.btrim(line, F.lit(BLANKS))
    untidy = reduce(or_, (F.contains(line, F.lit(blank)) for blank in ("  ", *BLANKS[1:])))
    return F.when(untidy, one_spaced(line)).otherwise(line)


def _raw_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` of every line that is not blank, as it stands in the text."""
    return (docs.where("doc_id IS NOT NULL")
            .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.btrim("line", F.lit(BLANKS)) != ""))


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` of the lines at ``places``, which are distinct, tidied.

    Bitmaps of fixed size mark these places, so that the other lines are left out before the shuffle. They may let
    some more lines pass, the more the larger the corpus; the last join drops those. It is an inner one, since Spark
    would move a semi join ahead of the bitmaps."""
    bitmap = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAPS)).alias("bitmap")
    bit = F.bitmap_bit_position(F.xxhash64("doc_id", "line_no")).alias("bit")
    marks = places.groupBy(bitmap).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (_raw_lines(docs).select("*", bitmap, bit).join(F.broadcast(marks), "bitmap")
              .where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1))
    return marked.join(places, ["doc_id", "line_no"]).select("doc_id", "line_no", _tidy(F.col("line")).alias("line"))


def _halves(line: Column, n: Column) -> dict[str, Column]:
    """Hashes of a line's first and last words, a little under half of its ``n`` words each.

    One edit leaves the words before or after it alone, so lines one edit apart share a hash. As
    they may differ in length by one, each line is also halved as if it were a word shorter. Null for
    lines too short to have near copies."""
    sizes = [F.greatest(F.floor((n - m) / 2), F.lit(0)).cast("int") for m in (1, 2)]
    return {f"half{i}": F.when(n >= NEAR_WORDS - 1, F.xxhash64(
        F.lit(side), k, F.call_function("substring_index", line, F.lit(" "), k * side)))
        for i, (k, side) in enumerate(product(sizes, (1, -1)))}


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, halves`` of the first of each group of equal lines."""
    line = F.col("line")
    lines = (_raw_lines(docs).withColumn("line", _tidy(line))
             .withColumn("n", F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1))
    halves = _halves(line, F.col("n"))
    return (lines.select("doc_id", "line_no", F.unhex(F.sha2("line", 256)).alias("digest"), *(h.alias(k) for k, h in halves.items()))
            .groupBy("digest").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), *(F.first(k).alias(k) for k in halves))
            .select("first.*", F.array_distinct(F.array(*halves)).alias("halves")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _all(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), _xor)


def _all_up_to_each(hashes: Column) -> Column:
    """For each element, all up to it combined; each pass doubles how many that are."""
    def shifted(sums: Column, k: Column) -> Column:
        nothing = F.array_repeat(F.lit(0).cast("long"), F.pow(F.lit(2), k).cast("int"))
        return F.slice(F.concat(nothing, sums), F.lit(1), F.size(sums))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(hashes))).cast("int"))
    return F.aggregate(passes, hashes, lambda sums, k: F.zip_with(sums, shifted(sums, k), _xor))


def _neighbourhood(words: Column) -> Column:
    """Hashes of a line as it is, then without its first word, without its second, and so on.

    A line's hash combines those of its words with their places. Without one word, the words
    before it keep their places and those after it move up by one."""
    def keys(c: Column) -> Column:
        moved_so_far = _once(F.zip_with(c["placed"], c["moved"], _xor), _all_up_to_each)
        return _once(_all(c["moved"]), lambda all_moved: F.concat(
            F.array(_all(c["placed"])),
            F.zip_with(moved_so_far, c["placed"], lambda a, b: _xor(_xor(a, b), all_moved))))

    return _once(F.struct(F.transform(words, lambda w, i: F.xxhash64(w, i)).alias("placed"),
                          F.transform(words, lambda w, i: F.xxhash64(w, i - 1)).alias("moved")), keys)


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written and read again: Spark then knows their size and broadcasts them if they are few."""
    folder = fresh_dir(rows.sparkSession, "lines")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists are equal or differ by one word replaced, added or left out."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    rest = lambda words, skipped: F.slice(words, F.greatest(at, F.lit(1)) + skipped, F.size(words))
    return (at == 0) | (rest(a, 1) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (rest(a, 0) == rest(b, 1))


def _sided(side: str, *place: Column) -> Column:
    return F.struct(F.lit(side).alias("side"), F.xxhash64("key", *place).alias("key"))


def near_copies(lines: DataFrame) -> DataFrame:
    """``first`` of the lines that are one edit away from an earlier line, and that line's ``earlier``.

    The longer line of each such pair has at least :data:`NEAR_WORDS` words: shorter lines emit only the
    key of the whole line.

    ``lines`` are distinct, with their place ``first`` and words ``w``. Within a key each line is
    only held against the earliest one on the other side, never against all: a line without one word
    (``d``) against whole lines (``s``), and against those where another word has that place (``r``)."""
    emitted = F.when(F.size("w") < NEAR_WORDS, 1).otherwise(F.size("w") + 1)
    keys = lines.select("first", F.slice(_neighbourhood(F.col("w")), F.lit(1), emitted).alias("keys"))
    shared = _stored(keys.select(F.explode(F.array_distinct("keys")).alias("key"))
                     .groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    sides = F.when(F.col("at") == 0, F.array(_sided("s"))).otherwise(F.array(_sided("d"), _sided("r", F.col("at"))))
    keyed = _stored(keys.select("first", F.posexplode("keys").alias("at", "key"))
                    .join(shared, "key", "left_semi").select("first", F.inline(sides)))
    least = keyed.groupBy("key").agg(*(F.min(F.when(F.col("side") == s, F.col("first"))).alias(s) for s in "rds"))
    other = F.when(F.col("side") == "r", F.col("r")).when(F.col("side") == "d", F.col("s")).otherwise(F.col("d"))
    pairs = (keyed.join(least, "key").select("first", other.alias("earlier"))
             .where(F.col("earlier") < F.col("first")).distinct())
    return (pairs.join(lines, "first")
            .join(lines.select(F.col("first").alias("earlier"), F.col("w").alias("v")), "earlier")
            .where(_one_edit(F.col("w"), F.col("v"))).groupBy("first").agg(F.min("earlier").alias("earlier")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` freed of repeated lines, plus ``n_dropped``.

    A line goes if the same line, or one that is one word edit away, stands earlier: in a
    document of smaller ``doc_id`` or further up. The edit counts only if the longer of the two lines
    has at least :data:`NEAR_WORDS` words; shorter lines go only if they are equal. White space counts as one space when lines are
    compared. Blank lines stay, null texts stay null, and a text may end up empty. ``doc_id`` names a
    document: rows that repeat one must have the same text, and rows without one keep theirs. An
    input column ``n_dropped`` is replaced.

    Equal lines are found by their SHA-256, so only lines that share half their words with another
    line are read again and compared by their text."""
    place = F.struct("doc_id", "line_no")
    distinct = _stored(_distinct_lines(docs))
    halves = distinct.select("doc_id", "line_no", F.explode("halves").alias("half")).where("half IS NOT NULL")
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    alike = _stored(halves.join(shared, "half", "left_semi").select("doc_id", "line_no").distinct())
    near = near_copies(_stored(_lines_at(docs, alike).select(place.alias("first"), F.split("line", " ").alias("w"))))
    kept = _stored(distinct.select(place.alias("first")).join(near, "first", "left_anti")
                   .groupBy("first.doc_id").agg(F.collect_list("first.line_no").alias("kept")))

    blank = F.filter(F.transform("lines", lambda line, i: F.when(~line.rlike(r"[^\x20\x09-\x0D]"), i)), lambda i: i.isNotNull())
    stay = F.when(F.col("doc_id").isNull(), F.transform("lines", lambda line, i: i)).otherwise(
        F.sort_array(F.concat(F.coalesce("kept", F.array().cast("array<int>")), blank)))
    rows = docs.select("doc_id", F.struct(*[c for c in docs.columns if c not in ("text", "n_dropped")]).alias("row"),
                       F.explode(F.array(F.split("text", "\n"))).alias("lines"))
    return (rows.join(kept, "doc_id", "left").withColumn("stay", stay)
            .select("row.*", F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n").alias("text"),
                    F.coalesce(F.size("lines") - F.size("stay"), F.lit(0)).alias("n_dropped")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return without_repeated_lines(load(spark, tables_dir, "documents", "doc_id", "text"))
