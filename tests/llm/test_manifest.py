"""The manifest of a made-up table against a tree built by hand."""

from hashlib import sha256

from pyspark.sql import functions as F

from tessera.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def raised(nodes):
    """The root of some nodes, and for each the siblings on the way to it."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        cuts = range(0, len(nodes), 16)
        for at in cuts:
            run = nodes[at : at + 16]
            for i in range(len(run)):
                for j in under[at + i]:
                    paths[j].append(("".join(run[:i]), "".join(run[i + 1 :])))
        nodes, under = [digest(*nodes[at : at + 16]) for at in cuts], [sum(under[at : at + 16], []) for at in cuts]
    return nodes[0], paths


def test_manifest_is_that_of_a_plain_tree(spark):
    """One source has two blocks and a last run of one leaf; others have one row, a null name or a null id."""
    rows = [(i, "hot", f"text {i}") for i in range(4097)] + [(9000 + i, None, "café") for i in range(17)]
    rows += [(8000, "alone", None), (None, "ids", ""), (7, "ids", "x"), (7, "ids", "x"), (7, "ids", "y"), (5, "é", "z")]
    docs = spark.createDataFrame([(*r, "k", "n") for r in rows], "doc_id long, source string, text string, key string, node string")
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(*row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: raised([x for _, x in sorted(groups[s], key=lambda r: (r[0] is not None, r))]) for s in names}
    root, over = raised([trees[s][0] for s in names])
    want = []
    for name, top in zip(names, over, strict=True):
        leaves = sorted(groups[name], key=lambda r: (r[0] is not None, r))
        want += ((i, x, trees[name][0], root, tuple(path + top), name) for (i, x), path in zip(leaves, trees[name][1], strict=True))
    got = manifest.manifest(docs, columns=COLUMNS, keep=["source", "key"])
    assert got.columns == ["doc_id", "source", "key", "leaf", "subroot", "root", "witness"]
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.witness)), r.source) for r in got.collect()), key=key) == sorted(want, key=key)


def test_a_changed_row_is_found(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], f"Text {i}") for i in range(100)], "doc_id long, source string, text string")
    kept = manifest.manifest(docs).drop("leaf")
    later = docs.withColumn("text", F.when(F.col("doc_id") == 37, "text 37").otherwise(F.col("text")))
    checked = later.select("doc_id", manifest.leaf_hash(docs.columns).alias("now")).join(kept, "doc_id")
    assert [r.doc_id for r in checked.filter(manifest.folded_root(F.col("now"), F.col("witness")) != F.col("root")).collect()] == [37]
    assert manifest.manifest(docs.limit(0)).count() == 0
