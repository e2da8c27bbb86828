"""Removal of passages that are repeated anywhere in a corpus, byte for byte.

A byte goes if it lies in a run of 400 bytes that also starts somewhere else, in
the same text or another one.

1. Every place where such a run can start is given an *anchor*: the 64 bytes with the
   least hash within the run.  Equal runs have equal anchors at equal distances, so they can be
   looked for among the texts around one anchor.  Neighbouring places with one
   anchor form a segment.
2. Anchors that stand in the corpus once are dropped.  Equal segments count as
   one, so a thousand copies of a text cost no more than two.
3. The different segments of an anchor are sorted by what follows it: a suffix array of these
   places, enhanced with the lengths of common prefixes.  A scan with a stack
   visits its common-prefix intervals, the inner ones first.  The segments of an
   interval go on equally to the right, and are told apart by what stands to the left.  Those that agree for
   long enough are a repeat, with all of its occurrences.
4. An anchor with very many different segments is not sorted in one task.  They are cut
   into parts with longer anchors, most of which are equal again, until the groups are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mix, substring_hashes, utf8
from tessera.session import job_dir, ship_package, table_path

LENGTH = 400
#: Bytes in an anchor.
ANCHOR = 64
#: Different segments of an anchor that one task sorts.
SORTED = 256
#: Places in a part of a segment whose anchor has more.
PART = 48
#: Places looked at together; with the bytes of the last run, less than 2 ** 20.
TOGETHER = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)

_SEGMENT = "anchor long, content long, lead int, start long, places int, copies int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value in each window of ``width`` values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[: n - width + 1], up[width - 1 : n])


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid end to end: bytes, and for each text in them its number and its first place there.

    A long text is cut into parts that overlap, so that each of its runs lies in one of them.
    """
    held, numbers, size = [], [], 0

    def part():
        return np.frombuffer(b"".join(held), dtype=np.uint8), np.array(numbers), np.cumsum([0, *map(len, held)])

    for number, text in enumerate(texts):
        if len(text) < length:
            continue
        for first in range(0, len(text) - length + 1, TOGETHER):
            piece = text[first : first + TOGETHER + length - 1]
            if held and size + len(piece) > TOGETHER:
                yield part()
                held, numbers, size = [], [], 0
            held.append(piece)
            numbers.append((number, first))
            size += len(piece)
    if held:
        yield part()


def segments(texts: list[bytes], length: int = LENGTH) -> dict[str, np.ndarray]:
    """Segments of all texts: number of the text, hash of the anchor and of the whole segment, its first place and more.

    ``lead`` is the distance from there to the anchor, ``places`` counts the runs that start in the segment.  In a text such
    as a row of equal letters neighbouring segments are the same; they become one with several ``copies``.
    """
    found: dict[str, list[np.ndarray]] = {c: [] for c in ("text", "anchor", "content", "lead", "start", "places", "copies")}
    for data, numbers, bounds in _parts(texts, length):
        hashes = substring_hashes(data)
        place = np.arange(len(data) - ANCHOR + 1)
        packed = (hashes(place, place + ANCHOR) & ~_PLACE) | place.astype(np.uint64)
        at = (_least(packed, length - ANCHOR + 1) & _PLACE).astype(np.int64)
        owner = np.repeat(np.arange(len(numbers)), np.diff(bounds))[: len(at)]
        inside = np.arange(len(at)) + length <= bounds[1:][owner]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (at[1:] != at[:-1])
        start = np.flatnonzero(first)
        places = np.add.reduceat(inside, start)
        anchor = at[start]
        lead = anchor - start
        content = mix(hashes(start, start + places + length - 1) ^ mix(lead.astype(np.uint64)))
        anchor = hashes(anchor, anchor + ANCHOR)
        again = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]) & (start[:-1] + places[:-1] == start[1:])
        head = np.flatnonzero(np.concatenate(([True], ~again)))
        copies = np.diff([*head, len(start)])
        text, offset = numbers[owner[start[head]]].T
        start = start[head] - bounds[owner[start[head]]] + offset
        for column, values in zip(found, (text, anchor[head], content[head], lead[head], start, places[head], copies), strict=True):
            found[column].append(values)
    return {c: np.concatenate(v) if v else np.empty(0, np.uint64 if c in ("anchor", "content") else np.int64) for c, v in found.items()}


def _segmented(length: int):
    """Map function: (id, version, text) to the segments of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = segments([t or b"" for t in utf8(batch.column("text"))], length)
            keys = batch.select(["id", "version"]).take(pa.array(rows["text"]))
            longs = [pa.array(rows[c].view(np.int64)) for c in ("anchor", "content")]
            rest = [pa.array(rows[c], kind) for c, kind in (("lead", pa.int32()), ("start", pa.int64()), ("places", pa.int32()), ("copies", pa.int32()))]
            yield pa.RecordBatch.from_arrays([*keys.columns, *longs, *rest], ["id", "version", "anchor", "content", "lead", "start", "places", "copies"])

    return run


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals of a suffix array, inner ones first: prefix length, first and last place.

    ``common`` holds the prefix lengths of neighbours.
    """
    stack = [(0, 0)]
    for i, length in enumerate([*common, 0]):
        first = i
        while stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, i
        if stack[-1][0] < length:
            stack.append((length, first))


def maximal_repeats(members: list[tuple[int, bytes]], length: int = LENGTH) -> Iterator[list[tuple[int, int, int]]]:
    """Repeats of at least ``length`` bytes over the anchor of (lead, segment) pairs, each with all of its occurrences.

    An occurrence is the number of the segment, and where the repeat begins and ends in it.
    """
    right = [text[lead:] for lead, text in members]
    left = [text[:lead][::-1] for lead, text in members]
    order = sorted(range(len(members)), key=right.__getitem__)
    for shared, first, last in _intervals([_common(right[a], right[b]) for a, b in pairwise(order)]):
        run: list[tuple[int, int]] = []
        by_left = sorted(order[first : last + 1], key=left.__getitem__)
        for a, b in pairwise(by_left):
            extension = _common(left[a], left[b])
            if extension + shared >= length:
                if not run:
                    run = [(a, extension)]
                run[-1] = (a, max(run[-1][1], extension))
                run.append((b, extension))
            elif run:
                yield [(i, members[i][0] - size, members[i][0] + shared) for i, size in run]
                run = []
        if run:
            yield [(i, members[i][0] - size, members[i][0] + shared) for i, size in run]


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by half-open spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SPANS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def _spans(column: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"from": a, "to": b} for a, b in spans] for spans in column], _SPANS)


def _repeated(length: int):
    """Map function: segments sorted by anchor to the repeated spans of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("anchor", "content", "n", "lead", "bytes")), strict=True))
        held: list[tuple[int, int, list[tuple[int, int]]]] = []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in held], pa.int64()), pa.array([r[1] for r in held], pa.int64()), _spans([r[2] for r in held])], ["anchor", "content", "spans"])

        for anchor, group in groupby(rows, key=lambda r: r[0]):
            own = list(group)
            spans = [[(0, len(text))] if n > 1 else [] for _, _, n, _, text in own]
            for repeat in maximal_repeats([(lead, text) for *_, lead, text in own], length):
                for i, start, end in repeat:
                    spans[i].append((start, end))
            held += ((anchor, row[1], _union(s)) for row, s in zip(own, spans, strict=True) if s)
            if len(held) > 5000:
                yield out()
                held.clear()
        yield out()

    return run


def _split(length: int, width: int):
    """Map function: segments to parts that start at most ``width`` places apart, each with a longer anchor.

    Parts end at equal distances from the old anchor in every segment.  The new one holds the bytes that all runs of such a part
    have in common, so equal runs stay together.
    """

    def number(*values: bytes) -> int:
        return int.from_bytes(blake2b(b"".join(values), digest_size=8).digest(), "little", signed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, content, n, lead, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "n", "lead", "bytes")), strict=True):
                at, places = 0, len(text) - length + 1
                while at < places:
                    low = (lead - at) // width * width
                    end = min(places, lead - low + 1)
                    core = text[lead - low : lead - low - width + 1 + length]
                    part, where = text[at : end + length - 1], (lead - at).to_bytes(4, "little")
                    rows.append((anchor, content, at, number(core, anchor.to_bytes(8, "little", signed=True), low.to_bytes(4, "little")), number(part, where), n, lead - at, part))
                    at = end
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "content", "at", "part_anchor", "part", "n", "lead", "bytes"])

    return run


def _stored(table: DataFrame) -> DataFrame:
    """A large table as compressed files in the shared folder."""
    path = job_dir(table.sparkSession, "repeats")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _spans_of(texts: DataFrame, length: int, sorted_: int, width: int = PART) -> DataFrame:
    """Rows (anchor, content, spans) for different segments (anchor, content, n, lead, bytes); spans count from their start."""
    large = texts.groupBy("anchor").agg(F.count("*").alias("different")).filter(F.col("different") > sorted_).select("anchor")
    small = texts.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    spans = small.mapInArrow(_repeated(length), "anchor long, content long, spans array<struct<from: long, to: long>>")
    if large.isEmpty():
        return spans
    parts = texts.join(large, "anchor", "left_semi").mapInArrow(_split(length, width), "anchor long, content long, at long, part_anchor long, part long, n long, lead int, bytes binary")
    parts = _stored(parts)
    different = parts.groupBy(F.col("part_anchor").alias("anchor"), F.col("part").alias("content")).agg(F.sum("n").alias("n"), F.first("lead").alias("lead"), F.first("bytes").alias("bytes"))
    known = _spans_of(_stored(different), length, sorted_, max(1, width // 8)).toDF("part_anchor", "part", "spans")
    moved = F.transform("spans", lambda s: F.struct((s["from"] + F.col("at")).alias("from"), (s["to"] + F.col("at")).alias("to")))
    whole = parts.select("anchor", "content", "at", "part_anchor", "part").join(known, ["part_anchor", "part"])
    return spans.unionByName(whole.groupBy("anchor", "content").agg(F.flatten(F.collect_list(moved)).alias("spans")))


def _texts(docs: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """The bytes of every different segment, read where it stands first."""
    place = F.min(F.struct("id", "version", "start")).alias("place")
    contents = found.groupBy("anchor", "content").agg(F.sum("copies").alias("n"), place, F.first("lead").alias("lead"), F.first("places").alias("places"))
    wanted = F.struct("anchor", "content", "n", "lead", "places", "place.start")
    wanted = contents.groupBy(F.col("place.id").alias("_id"), F.col("place.version").alias("_version")).agg(F.collect_list(wanted).alias("wanted"))
    # Rows that are equal have equal bytes, and one of them is enough.
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
    cut = lambda s: F.struct(*(s[c].alias(c) for c in ("anchor", "content", "n", "lead")), F.substring(F.col("text").cast("binary"), (s["start"] + 1).cast("int"), s["places"] + length - 1).alias("bytes"))
    return _stored(texts.select(F.explode(F.transform("wanted", cut)).alias("s")).select("s.*"))


def _repeated_spans(docs: DataFrame, length: int, sorted_: int) -> DataFrame:
    """Rows (_id, _version, spans) for texts with repeated bytes; spans may overlap."""
    kinds = f"id {docs.schema['id'].dataType.simpleString()}, version long, {_SEGMENT}"
    every = _stored(docs.mapInArrow(_segmented(length), kinds))
    anchors = every.groupBy("anchor").agg(F.sum("copies").alias("n"), (F.min("content") < F.max("content")).alias("differ")).filter("n > 1").drop("n")
    found = _stored(every.join(anchors, "anchor"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), (F.col("places").cast("long") * F.col("copies") + length - 1).alias("to")))
    differ = found.filter("differ")
    known = _spans_of(_texts(docs, differ, length), length, sorted_)
    differ = differ.join(known, ["anchor", "content"]).withColumn("spans", F.when(F.col("copies") > 1, whole).otherwise(F.col("spans")))
    spans = found.filter("not differ").withColumn("spans", whole).select("id", "version", "start", "spans").unionByName(differ.select("id", "version", "start", "spans"))
    moved = F.transform("spans", lambda s: F.struct((s["from"] + F.col("start")).alias("from"), (s["to"] + F.col("start")).alias("to")))
    return spans.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.flatten(F.collect_list(moved)).alias("spans"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    sizes, removed, kept = [], [], []
    for text, found in zip(utf8(texts), spans.to_pylist(), strict=True):
        text, at, pieces = text or b"", 0, []
        runs = _union([(s["from"], s["to"]) for s in found or ()])
        for start, end in runs:
            pieces.append(text[at:start])
            at = end
        sizes.append(len(text))
        removed.append(runs)
        kept.append(b"".join([*pieces, text[at:]]))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), _spans(removed), pa.array(kept, pa.binary())], ["n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, sorted_segments: int = SORTED, out_col: str = "_repeats") -> DataFrame:
    """Rows (``id_col``, ``out_col``), one for each row of ``docs``, with what is left of its text.

    The struct holds ``n_bytes``, the ``removed`` spans as byte offsets, and the ``kept`` bytes.  A span may end inside a
    character, so these need not be valid UTF-8.  Every copy of a repeated passage goes, the first one too.
    Null and empty texts have no bytes.  Rows that repeat an id are texts of their own; if
    their texts are equal, they repeat each other.  Other columns are ignored.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    spans = _repeated_spans(texts, length, sorted_segments)
    joined = texts.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    cut = F.arrow_udf(_cut, "struct<n_bytes: bigint, removed: array<struct<from: bigint, to: bigint>>, kept: binary>").asNondeterministic()
    return joined.select(F.col("id").alias(id_col), cut("text", "spans").alias(out_col))


def n_removed(repeats: Column) -> Column:
    """Number of bytes in removed spans."""
    return repeats["n_bytes"] - F.octet_length(repeats["kept"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that stand elsewhere too."""
    repeats = F.col("_repeats")
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id",
        repeats["n_bytes"].alias("n_bytes"),
        n_removed(repeats).alias("n_removed"),
        F.size(repeats["removed"]).cast("long").alias("n_spans"),
        F.sha2(repeats["kept"], 256).alias("kept_sha256"),
    )
