"""Merkle manifest of a dataset: one root for all rows, and a witness with which each row can be checked alone.

Rows are hashed into leaves.  In every group (a source, say) each run of 16
neighbouring nodes is hashed into a node of the next level until one is left,
and the roots of all groups are joined to one root in the same way.

Leaves are appended in order to blocks of aligned runs, one block to a task at a
time.  A block keeps a partial witness with each open subtree: the siblings
seen so far.  Every later sibling that is completed extends it.  The roots of the blocks
are appended to blocks of the next level just like leaves, so a group of any size
is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import positions
from tessera.session import materialize, ship_package

#: Nodes that are hashed together.
RUN = 16
#: Levels above the first runs that one block spans.
HEIGHT = 2
#: Runs of leaves in a block.
BLOCK = RUN**HEIGHT

_STEPS = "array<struct<before: string, after: string>>"


def leaf_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each written as byte count, colon and value; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness; it equals the dataset's root only for an unchanged row."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_hash(witness: Column) -> Column:
    """SHA-256 of all siblings of a witness, level by level."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class _Open:
    """A run that is still open: its nodes, their siblings, and the witnesses of what lies below."""

    def __init__(self):
        self.nodes: list[str] = []
        self.siblings: list[tuple[list[str], list[str]]] = []
        self.below: list[list] = []


class Subtree:
    """Nodes appended in order below one root, ``height`` levels up."""

    def __init__(self, height: int):
        self.open = [_Open() for _ in range(height)]
        self.root: str | None = None

    def append(self, node: str, witnesses: list[list], level: int = 0) -> None:
        """Add a complete node; ``witnesses`` are those of the rows below it."""
        if level == len(self.open):
            self.root = node
            return
        run = self.open[level]
        for _, after in run.siblings:
            after.append(node)
        own = (run.nodes.copy(), [])
        for witness in witnesses:
            witness.append(own)
        run.nodes.append(node)
        run.siblings.append(own)
        run.below += witnesses
        if len(run.nodes) == RUN:
            self.complete(level)

    def complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], _Open()
        self.append(sha256("".join(run.nodes).encode()).hexdigest(), run.below, level + 1)

    def finish(self) -> None:
        """Complete the last runs, which may be short."""
        for level, run in enumerate(self.open):
            if run.nodes:
                self.complete(level)


def _height(nodes: int) -> int:
    """Levels above the first runs of a group, as far as its blocks reach."""
    runs, height = -(-nodes // RUN), 0
    while height < HEIGHT and RUN**height < runs:
        height += 1
    return height


def _appended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to runs, sorted by group and place, their witness within the block and the root of the block."""
    key, tree, held = None, Subtree(0), []

    def ready(last: bool) -> Iterator[pa.RecordBatch]:
        while held and (last or held[0][1][-1][1].root):
            batch, rows = held.pop(0)
            steps = [[{"before": "".join(a), "after": "".join(b)} for a, b in witness] for witness, _ in rows]
            kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(steps, kind), pa.array([t.root for _, t in rows], pa.string())], [*batch.schema.names, "above", "top"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = []
        for group, block, total, nodes in zip(*(batch.column(c).to_pylist() for c in ("g", "block", "n", "nodes")), strict=True):
            if (group, block) != key:
                tree.finish()
                key, tree = (group, block), Subtree(_height(total))
            rows.append(([], tree))
            tree.append(sha256("".join(nodes).encode()).hexdigest() if total > 1 else nodes[0], [rows[-1][0]])
        held.append((batch, rows))
        yield from ready(False)
    tree.finish()
    yield from ready(True)


def _proved(nodes: DataFrame, grouped: bool) -> DataFrame:
    """Rows (g, pos, row, node, subroot, root, witness) for nodes (g, pos, n, node, row), where ``n`` is the size of group ``g``.

    With ``grouped`` the witness goes on from the root of the group to that of all groups.
    """
    runs = nodes.groupBy("g", F.expr(f"pos div {RUN}").alias("run")).agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "node", "row"))).alias("items"))
    runs = runs.select("g", "run", F.expr(f"run div {BLOCK}").alias("block"), "n", F.col("items.node").alias("nodes"), "items")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema.fields)
    runs = runs.repartition("g", "block").sortWithinPartitions("g", "run").mapInArrow(_appended, f"{schema}, above {_STEPS}, top string")
    runs = materialize(runs)
    tops = runs.filter(F.col("run") % BLOCK == 0).select("g", F.col("block").alias("pos"), F.expr(f"(n + {RUN * BLOCK - 1}) div {RUN * BLOCK}").alias("n"), F.col("top").alias("node"), F.lit(0).alias("row"))
    if not runs.filter(F.col("n") > RUN * BLOCK).isEmpty():
        over = _proved(tops, grouped).select("g", F.col("pos").alias("block"), "subroot", "root", "witness")
    elif grouped:
        roots = tops.select(F.lit(0).cast("long").alias("g"), F.col("g").alias("pos"), F.lit(tops.count()).cast("long").alias("n"), "node", "row")
        over = _proved(roots, False).select(F.col("pos").alias("g"), F.lit(0).cast("long").alias("block"), F.col("node").alias("subroot"), "root", "witness")
    else:
        over = None
    if over is None:
        runs = runs.withColumns({"subroot": F.col("top"), "root": F.col("top")})
    else:
        runs = runs.join(over, ["g", "block"]).withColumn("above", F.concat("above", "witness")).drop("witness")
    each = runs.select("g", "n", "nodes", "above", "subroot", "root", F.posexplode("items").alias("i", "item"))
    siblings = F.struct(
        F.array_join(F.slice("nodes", F.lit(1), F.col("i")), "").alias("before"),
        F.array_join(F.slice("nodes", F.col("i") + 2, F.lit(RUN)), "").alias("after"),
    )
    witness = F.when(F.col("n") > 1, F.concat(F.array(siblings), "above")).otherwise(F.col("above"))
    return each.select("g", "item.pos", "item.row", "item.node", "subroot", "root", witness.alias("witness"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves (key, id, node, row) with the number of their group, their place in it and its size.

    Rows are sorted over all partitions; what is counted for each partition and group gives the places.
    """
    order = ["key", "id", "node"]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumns({"part": F.spark_partition_id(), "seq": F.monotonically_increasing_id()}))
    counts = materialize(ranged.groupBy("part", "key").agg(F.count("*").alias("rows"), F.min("seq").alias("first")))
    numbers = positions(counts.select("key").distinct(), ["key"], name="number").withColumnRenamed("key", "_key")
    group = Window.partitionBy("key")
    earlier = F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumns({"earlier": F.coalesce(earlier, F.lit(0)), "n": F.sum("rows").over(group)})
    counts = counts.join(numbers, F.col("key") == F.col("_key")).select("part", "key", "first", "earlier", "n", (F.col("number") - 1).cast("long").alias("g"))
    return ranged.join(counts, ["part", "key"]).select("g", (F.col("seq") - F.col("first") + F.col("earlier")).alias("pos"), "n", "node", "row")


def manifest(docs: DataFrame, *, id_col: str = "doc_id", group_col: str = "source", columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the columns in ``keep``, ``leaf``, ``subroot``, ``root`` and ``witness``.

    ``columns`` names what a leaf is made of (all columns if not given).  Leaves of a group ascend by id, nulls
    first; rows that repeat an id are leaves of their own, in the order of their hashes.  Groups ascend by name, null first.
    ``folded_root(leaf_hash(columns), witness)`` checks a row of any later copy
    of the dataset against ``root``.  An empty table has no root and gives no row.  Columns in ``keep`` must be
    of types that can be ordered; they may not be called leaf, subroot, root or witness.
    """
    ship_package(docs.sparkSession)
    row = F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)))
    key = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(key.alias("key"), F.col(id_col).alias("id"), leaf_hash(columns or docs.columns).alias("node"), row.alias("row"))
    proved = _proved(_placed(materialize(leaves)), True)
    kept = [F.col(f"row.k{i}").alias(c) for i, c in enumerate(keep)]
    return proved.select(F.col("row.id").alias(id_col), *kept, F.col("node").alias("leaf"), "subroot", "root", "witness")
