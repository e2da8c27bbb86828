"""Line deduplication across documents by an exact set-similarity join.

A line is the set of its distinct lower-cased words.  It is removed if an
earlier line (by document id, then line number) has a Jaccard similarity of at
least the threshold with it.  Lines with equal sets are grouped by a signature, which
settles short lines: one word more or less already takes them below the threshold.
For longer ones words are ordered by rarity, so two similar lines must
share a word within a short prefix; matches are looked for there alone, and
length, position and a bitmap of the set rule out most candidates before
the words of the two lines are compared.  Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import free_name
from tessera.session import job_dir, materialize, table_path

PERCENT = 90
#: Hashed bins in which word frequencies are counted; a power of 2.  So many fit Spark's fast aggregation map.
BINS = 1 << 16
_GROUP = 512
#: Numbers in a table of lines that is sent to all tasks, about 16 MB; a longer one is joined by a shuffle.
BROADCAST_NUMBERS = 1_000_000
_LOW = (1 << 57) - 1


def _plain(text: Column) -> Column:
    """Lower-cased text with blanks alone between words."""
    text = F.lower(text)
    for blank in "\t\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def _words(line: Column) -> Column:
    """Distinct words of a plain line."""
    return F.array_distinct(F.array_remove(F.split(line, " "), ""))


def _sent(table: DataFrame, numbers: str = "2") -> DataFrame:
    """A materialized table, marked for broadcast if it is small; ``numbers`` says how many a row holds."""
    return F.broadcast(table) if (table.agg(F.sum(F.expr(numbers))).first()[0] or 0) <= BROADCAST_NUMBERS else table


def _stored(table: DataFrame) -> DataFrame:
    """A large table as compressed files in the shared folder."""
    path = job_dir(table.sparkSession, "lines")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _rarity(docs: DataFrame) -> Column:
    """Array literal with the frequency class (a logarithm) of the words in each bin of hashes, over all texts.

    A class stands in the top bits of its value, ready to be joined with the rest of a word's hash.

    The order of words only has to be the same everywhere, so words that share a bin may share a class.
    """
    words = docs.select(F.explode(F.split(F.replace(_plain(F.col("text")), F.lit("\n"), F.lit(" ")), " ")).alias("word")).filter("word <> ''")
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(BINS - 1)).alias("bin")).agg(F.count("*").alias("n"))
    classes = docs.sparkSession.range(BINS).withColumnRenamed("id", "bin").join(counts, "bin", "left")
    value = F.struct("bin", F.shiftleft(F.least(F.floor(2 * F.log2(F.coalesce("n", F.lit(0)) + 1)), F.lit(62)), 57).cast("string").alias("class"))
    runs = classes.groupBy(F.floor(F.col("bin") / _GROUP).alias("run")).agg(F.array_join(F.transform(F.array_sort(F.collect_list(value)), lambda v: v["class"]), ",").alias("classes"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("run", "classes"))), lambda r: r["classes"]), ",")
    return F.split(F.lit(runs.agg(whole).first()[0]), ",").cast("array<bigint>")


def _bit(word: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))


def _lines(docs: DataFrame, percent: int) -> DataFrame:
    """Distinct lines at their first place: at, n, signature, bits and prefix; and every place of each.

    ``at`` is (doc, line).  The prefix holds the rarest words as hashes, with
    the frequency class in the top bits so that sorting gives the order.  Bits and
    prefix are null for lines so short that only an equal set is similar.
    """
    classes = _rarity(docs)

    def ranked(word: Column) -> Column:
        # An array that can't hold nulls is sorted as plain numbers.
        rarity = F.coalesce(F.get(classes, word.bitwiseAND(F.lit(BINS - 1)).cast("int")), F.lit(0).cast("long"))
        return rarity.bitwiseOR(word.bitwiseAND(F.lit(_LOW)))

    split = docs.select("doc", F.posexplode(F.split(_plain(F.col("text")), "\n")).alias("line", "content")).filter("content <> ''")
    hashes = F.transform(F.array_remove(F.split("content", " "), ""), lambda word: F.xxhash64(word))
    words = F.sort_array(F.transform(F.array_distinct(hashes), ranked))
    # A filter on the size of "words" would be moved below this projection and compute the words twice.
    sets = split.select("doc", "line", F.explode(F.filter(F.array(words), lambda w: F.size(w) > 0)).alias("words"))
    n = F.size("words")
    length = n - F.ceil(n * percent / 100).cast("int") + 1
    bits = F.aggregate("words", F.lit(0).cast("long"), lambda acc, w: acc.bitwiseXOR(_bit(w)))
    comparable = 100 * n >= percent * (n + 1)
    prefix = F.slice("words", F.lit(1), length)
    return sets.select(F.struct("doc", "line").alias("at"), n.alias("n"), F.xxhash64("words").alias("signature"), F.when(comparable, bits).alias("bits"), F.when(comparable, prefix).alias("prefix"))


def _may_match(x: str, y: str, percent: int) -> Column:
    """Filters that no pair of similar lines fails: order, length, position and bitmap."""
    a, b = F.col(f"{x}.n"), F.col(f"{y}.n")
    # Of n words in both lines together, a match shares at least this many.
    shared = F.ceil(percent * (a + b) / (100 + percent))
    left = F.least(a - F.col(f"{x}.place"), b - F.col(f"{y}.place"))
    differing = F.bit_count(F.col(f"{x}.bits").bitwiseXOR(F.col(f"{y}.bits")))
    return (F.col(f"{y}.at") < F.col(f"{x}.at")) & (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (left + F.least(f"{x}.place", f"{y}.place") >= shared) & (differing <= a + b - 2 * shared)


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Places ``x`` of the pairs (x, y) whose lines are similar, compared word by word."""
    pairs = materialize(pairs)
    wanted = pairs.select(F.explode(F.array("x", "y")).alias("at")).distinct()
    wanted = materialize(wanted.groupBy(F.col("at.doc").alias("doc")).agg(F.collect_list("at.line").alias("lines")))
    texts = docs.join(_sent(wanted, "1 + size(lines)"), "doc").select("doc", F.split(_plain(F.col("text")), "\n").alias("all"), "lines")
    words = materialize(texts.select("doc", F.explode(F.transform("lines", lambda i: F.struct(i.alias("line"), F.get("all", i).alias("content")))).alias("l")).select(F.struct("doc", "l.line").alias("at"), _words(F.col("l.content")).alias("words")))
    both = pairs.join(words.select(F.col("at").alias("x"), F.col("words").alias("a")), "x").join(words.select(F.col("at").alias("y"), F.col("words").alias("b")), "y")
    common = F.size(F.array_intersect("a", "b"))
    return both.filter(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("x").distinct()


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Rows (doc, lines): for each document the numbers, from 0, of lines that repeat an earlier line.

    Lines without a word never count.  Rows without id or text are left out, and rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).dropna()
    lines = _stored(_lines(docs, percent))
    firsts = lines.filter("prefix is not null").groupBy("signature").agg(F.min(F.struct("at", "n", "bits", "prefix")).alias("first"))
    posted = firsts.select("first.at", "first.n", "first.bits", F.posexplode("first.prefix").alias("place", "word"))
    # The earliest line with a word settles most copies in large groups, so that few lines are compared with whole groups.
    group = Window.partitionBy("word")
    grouped = posted.select("word", F.struct("at", "n", "bits", "place").alias("x"))
    grouped = grouped.withColumns({"y": F.min("x").over(group), "size": F.count("*").over(group)}).filter("size > 1")
    # A group of two needs no other comparison.
    grouped = _stored(grouped.withColumn("near", _may_match("x", "y", percent)).filter("near or size > 2"))
    near = grouped.filter("near").select(F.col("x.at").alias("x"), F.col("y.at").alias("y")).distinct()
    settled = materialize(_verified(near, docs, percent))
    large = grouped.filter("size > 2").select("word", "x")
    open_ = large.join(_sent(settled.select(F.col("x").alias("done"))), F.col("x.at") == F.col("done"), "left_anti")
    pairs = open_.join(large.withColumnRenamed("x", "y"), "word").filter(_may_match("x", "y", percent))
    rest = pairs.select(F.col("x.at").alias("x"), F.col("y.at").alias("y")).distinct()
    similar = settled.union(_verified(rest, docs, percent)).select(F.col("x").alias("at"), F.lit(True).alias("similar"))
    known = lines.groupBy("signature").agg(F.min("at").alias("at"), F.count("*").alias("places")).join(similar, "at", "left").filter("places > 1 or similar")
    again = lines.select("signature", F.col("at").alias("place")).join(known, "signature").filter("similar or place <> at")
    return again.groupBy(F.col("place.doc").alias("doc")).agg(F.collect_set("place.line").alias("lines"))


def dedup_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", removed_col: str = "_removed", **options) -> DataFrame:
    """``docs`` without repeated lines in their texts, and with the number of lines removed.

    All rows stay, even if no line is left.  Other lines keep their order and content.  Null and empty texts, and rows
    without an id, stay as they are.  Rows that repeat an id lose the same lines.
    """
    doc, lines = free_name(docs, "_doc"), free_name(docs, "_lines")
    found = materialize(repeated_lines(docs, id_col=id_col, text_col=text_col, **options).select(F.col("doc").alias(doc), F.col("lines").alias(lines)))
    found = _sent(found, f"1 + size({lines})")
    # Hashed, as a text can have very many repeated lines.
    numbers = lambda split: F.array_except(F.sequence(F.lit(0), F.size(split) - 1), lines)
    kept = F.transform(F.array(F.split(text_col, "\n")), lambda split: F.array_join(F.transform(numbers(split), lambda i: F.get(split, i)), "\n"))[0]
    joined = docs.join(found, docs[id_col] == found[doc], "left")
    changed = joined.withColumn(text_col, F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(kept))
    return changed.withColumn(removed_col, F.coalesce(F.size(lines), F.lit(0))).drop(doc, lines)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document or line has."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return dedup_lines(docs, removed_col="n_removed")
