"""Near-duplicate documents by MinHash sketches, banding and exact verification.

A document's set holds hashes of its distinct word shingles.  Its sketch comes
from *fast similarity sketching* (Dahlgaard, Knudsen and Thorup, 2017): in
round ``i`` every shingle is placed into a hashed bin with the value ``i`` plus
a hashed fraction, each bin keeps its least value, and rounds go on until no
bin is empty; rounds beyond the number of bins fill one given bin each, so
that every coordinate fills.  Equal coordinates estimate the Jaccard
similarity with the concentration of independent samples, at a cost close to
the size of the set.

The steps, all keyed joins and aggregates:

1. documents with equal sets collapse into one representative;
2. representatives that agree on a whole band of coordinates are candidates,
   and connected candidates form a cluster (a superset of any group);
3. clusters are compared on full sets, in blocks of bounded size, and each
   block returns a spanning forest of its true links, never all pairs;
4. connected components of those links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import mix, shingle_hashes, utf8, word_hashes
from tessera.session import materialize, ship_package, table_path

SHINGLE = 5
PERCENT = 85
BANDS = 24
ROWS = 6
#: Documents, and shingles of documents, in one block of a comparison.
BLOCK_DOCS = 2048
BLOCK_SHINGLES = 1_500_000


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a lower-cased text; none for null or blank texts."""
    return np.unique(shingle_hashes(word_hashes((text or b"").lower()), size))


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of hashes: one value for each bin.

    The round number stands in the top bits of a value, so that a bin filled in
    an earlier round keeps its value.  Several rounds run at once for small sets.
    """
    empty = np.uint64(2**64 - 1)
    out = np.full(bins, empty)
    step = max(1, 512 // len(items))
    for first in range(0, bins, step):
        rounds = np.arange(first, min(first + step, bins), dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] ^ mix(rounds + np.uint64(1)))
        place = (hashed >> np.uint64(40)) % np.uint64(bins)
        value = (rounds << np.uint64(48)) | (mix(hashed) >> np.uint64(16))
        np.minimum.at(out, place.ravel().astype(np.int64), value.ravel())
        if (out != empty).all():
            return out
    for i in np.flatnonzero(out == empty):
        out[i] = (np.uint64(bins + i) << np.uint64(48)) | (mix(items ^ mix(np.uint64([bins + i + 1]))).min() >> np.uint64(16))
    return out


def _sketches(size: int, bands: int, rows: int):
    """Arrow function: text to (set size, 128-bit signature of the set, band keys)."""

    def convert(column: pa.Array) -> pa.Array:
        counts, signatures, keys = [], [], []
        for text in utf8(column):
            items = shingle_set(text, size)
            counts.append(len(items))
            if not len(items):
                signatures.append(None)
                keys.append([])
                continue
            signatures.append(np.uint64([np.bitwise_xor.reduce(mix(items)), np.add.reduce(mix(items + np.uint64(7)))]).tobytes())
            parts = sketch(items, bands * rows).reshape(bands, rows)
            key = np.arange(1, bands + 1, dtype=np.uint64)
            for i in range(rows):
                key = mix(key ^ parts[:, i])
            keys.append(key.view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n_shingles", "signature", "bands"],
        )

    return F.arrow_udf(convert, "struct<n_shingles: bigint, signature: binary, bands: array<bigint>>")


def _links(sets: list[np.ndarray], other: int, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs with ``100 * intersection >= percent * union``.

    ``sets`` holds two blocks, the second from index ``other``; with ``other``
    0 all pairs count.  Intersections come from products of incidence matrices over the
    shingles that at least two sets share, a slice of shingles at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, index, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[index] > 1
    owner, index = owner[shared], (np.cumsum(count > 1) - 1)[index[shared]]
    order = np.argsort(index, kind="stable")
    owner, index = owner[order], index[order]
    width, common = 4096, np.zeros((len(sets) - other, len(sets)), dtype=np.float32)
    for low in range(0, int(index[-1]) + 1 if len(index) else 0, width):
        part = slice(*np.searchsorted(index, [low, low + width]))
        matrix = np.zeros((len(sets), min(width, int(index[-1]) + 1 - low)), dtype=np.float32)
        matrix[owner[part], index[part] - low] = 1
        common += matrix[other:] @ matrix.T
    union = sizes[other:, None] + sizes[None, :] - common
    linked = 100 * common.astype(np.float64) >= percent * union
    found, seen = [], np.zeros(len(sets), dtype=bool)
    for root in range(len(sets)):
        if seen[root]:
            continue
        seen[root], queue = True, [root]
        while queue:
            at = queue.pop()
            near = np.zeros(len(sets), dtype=bool)
            if at >= other:
                near |= linked[at - other]
            near[other:] |= linked[:, at]
            for x in np.flatnonzero(near & ~seen):
                seen[x] = True
                queue.append(x)
                found.append((at, x))
    return found


def _compare(size: int, percent: int):
    """Map function over rows sorted by (cluster, block pair): true links of each block pair."""

    def links(rows: list[tuple[int, bool, np.ndarray]], found: list[tuple[int, int]]) -> None:
        rows.sort(key=lambda r: r[1])
        other = sum(not second for _, second, _ in rows)
        pairs = _links([items for _, _, items in rows], other if other < len(rows) else 0, percent)
        found += ((rows[a][0], rows[b][0]) for a, b in pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []

        def batch_of(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            columns = [batch.column(i) for i in range(5)]
            for cluster, pair, row, second, text in zip(*(c.to_pylist() for c in columns[:4]), utf8(columns[4]), strict=True):
                if (cluster, pair) != key:
                    if len(rows) > 1:
                        links(rows, found)
                    key, rows = (cluster, pair), []
                rows.append((row, second, shingle_set(text, size)))
            yield batch_of(found)
            found = []
        if len(rows) > 1:
            links(rows, found)
            yield batch_of(found)

    return run


def _block_pairs(members: DataFrame, block_docs: int, block_shingles: int) -> DataFrame:
    """Rows (cluster, pair, id, second): each member once for every block it is compared with.

    A cluster is cut into blocks of bounded size; a cluster of one block, the
    usual case, gives a single pair, that block with itself.
    """
    needed = F.greatest(F.count("*") / block_docs, F.sum("n_shingles") / block_shingles)
    blocks = members.groupBy("cluster").agg(F.ceil(needed).cast("long").alias("blocks"))
    placed = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("partner")
    return placed.select("cluster", "id", "block", "blocks", partner).select(
        "cluster",
        (F.least("block", "partner") * F.col("blocks") + F.greatest("block", "partner")).alias("pair"),
        "id",
        (F.col("block") > F.col("partner")).alias("second"),
    )


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
    block_docs: int = BLOCK_DOCS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per id: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (it is that id itself).
    Null and blank texts have an empty set and link with nothing; a text of
    fewer words than a shingle is one shingle.  Repeated rows count once (of
    texts that share an id, the one with the largest set is searched with); rows
    without an id are left out.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    made = texts.select("id", _sketches(shingle, bands, rows)("text").alias("s")).select("id", "s.*")
    sketched = materialize(made.groupBy("id").agg(F.max_by(F.struct("n_shingles", "signature", "bands"), F.struct("n_shingles", "signature")).alias("s")).select("id", "s.*"))

    firsts = sketched.filter("n_shingles > 0").groupBy("signature").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    banded = firsts.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    near = banded.join(buckets, "band").filter("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    clusters = connected_components(near).withColumnRenamed("component", "cluster")

    members = clusters.join(sketched.select("id", "n_shingles"), "id")
    compared = (
        _block_pairs(members, block_docs, block_shingles)
        .join(texts, "id")
        .select("cluster", "pair", "id", "second", "text")
        .repartition("cluster", "pair")
        .sortWithinPartitions("cluster", "pair")
    )
    links = compared.mapInArrow(_compare(shingle, percent), "a long, b long")
    groups = connected_components(links)

    same = sketched.join(firsts.select("signature", F.col("id").alias("first")), "signature", "left")
    joined = same.join(groups.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "first", "id")
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
