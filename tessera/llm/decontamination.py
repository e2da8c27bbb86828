"""Benchmark decontamination: find test items inside training texts and remove them.

Every window of 13 consecutive words of a test item goes into a hash set that
is broadcast to the tasks; an item of fewer words is one window.  Each text is
read once: its words become vocabulary numbers of the items, and only where a
whole window of known words starts is the window looked up.  Numbers stand for
exact words, so a hit is a true match.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_name
from tessera.llm.words import spans, utf8, word_bytes
from tessera.session import materialize, ship_package, table_path

WINDOW = 13
#: Characters of test items in one hash set; more items take further passes.
BLOCK_CHARS = 16_000_000

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Lower-cases A-Z and turns separators into blanks.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else 32 if c in _SEPARATORS else c for c in range(256))

_HITS = "struct<n_words: bigint, starts: array<bigint>, ends: array<bigint>, items: array<string>>"


def _index(items: list[tuple[str, str]], window: int) -> tuple[dict, dict, dict]:
    """Vocabulary, windows by their word numbers, and by length which words start a window."""
    vocabulary: dict[bytes, int] = {}
    windows: dict[bytes, set[str]] = {}
    lengths: dict[int, set[int]] = {}
    for item, text in items:
        words = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in text.encode().translate(NORMAL).split()], dtype=np.int32)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(words[i : i + size].tobytes(), set()).add(item)
            lengths.setdefault(size, set()).add(int(words[i]))
    starters = {}
    for size, first in lengths.items():
        starters[size] = np.zeros(len(vocabulary) + 1, dtype=bool)
        starters[size][list(first)] = True
    return vocabulary, windows, starters


def _merged(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open word ranges."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(index):
    """Arrow function: (text, earlier hits) to hits with those of this hash set added."""

    def convert(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        vocabulary, windows, starters = index.value
        rows = []
        for text, old in zip(utf8(texts), earlier.to_pylist(), strict=True):
            words = (text or b"").translate(NORMAL).split()
            found = list(zip(old["starts"], old["ends"], strict=True)) if old else []
            items = set(old["items"]) if old else set()
            numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), dtype=np.int32, count=len(words))
            known = np.concatenate(([0], np.cumsum(numbers >= 0)))
            for size, starts in starters.items():
                if len(words) < size:
                    continue
                whole = (known[size:] - known[:-size] == size) & starts[numbers[: len(words) - size + 1]]
                for i in np.flatnonzero(whole).tolist():
                    if hit := windows.get(numbers[i : i + size].tobytes()):
                        items |= hit
                        found.append((i, i + size))
            found = _merged(found)
            rows.append({"n_words": len(words), "starts": [a for a, _ in found], "ends": [b for _, b in found], "items": sorted(items)})
        kind = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    # Filters on the hits must not be moved below what computes the text.
    return F.arrow_udf(convert, _HITS).asNondeterministic()


def with_hits(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS, hits_col: str = "_hits") -> DataFrame:
    """``docs`` with a column ``hits_col``: word count, hit word ranges and the ids of the items found.

    The items are broadcast in blocks of at most about ``block_chars``
    characters, one pass over the texts for each block, so the memory of a task stays
    bounded however many items there are.  Items without id, text or words are
    never found; repeated items count once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).dropna()
    blocks = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // block_chars
    out = docs.withColumn(hits_col, F.lit(None).cast(_HITS))
    for block in range(blocks):
        if block:
            out = materialize(out)
        rows = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()]
        out = out.withColumn(hits_col, _scan(spark.sparkContext.broadcast(_index(rows, window)))(F.col(text_col), F.col(hits_col)))
    return out


def n_hit(hits: Column) -> Column:
    """Number of words in hit ranges."""
    return F.aggregate(F.zip_with(hits["starts"], hits["ends"], lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)


def is_contaminated(hits: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` is hit."""
    return (n_hit(hits) > 0) & (share * n_hit(hits) >= hits["n_words"])


def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    is_word, out = word_bytes(_SEPARATORS.translate(None, bytes(range(65, 91)))), []
    for text, hit in zip(utf8(texts), hits.to_pylist(), strict=True):
        if text is not None and hit and hit["starts"]:
            start, end = spans(np.frombuffer(text, dtype=np.uint8), is_word)
            for a, b in zip(reversed(hit["starts"]), reversed(hit["ends"]), strict=True):
                text = text[: start[a]] + text[end[b - 1] :]
        out.append(text)
    return pa.array(out, pa.binary()).cast(pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, remove: str = "documents", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without test items; columns stay as they are.

    ``remove="documents"`` drops documents in which at least a twentieth of the
    words is hit and leaves all others unchanged; ``remove="spans"`` keeps every
    document and cuts the hit words out of its text.  Null and empty texts have no hits, so they stay.  Rows that
    repeat an id are judged each by its own text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    hits = free_name(docs, "_hits")
    found = with_hits(docs, benchmark, text_col=text_col, hits_col=hits, **options)
    if remove == "documents":
        return found.filter(~is_contaminated(F.col(hits))).drop(hits)
    return found.withColumn(text_col, F.arrow_udf(_cut, "string")(F.col(text_col), F.col(hits))).drop(hits)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in every document, with the share of words that they cover."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    hits = F.col("_hits")
    return with_hits(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        n_hit(hits).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )
