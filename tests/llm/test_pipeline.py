"""The corpus pipeline on small made-up rows."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, scratch):
    rng = random.Random(2)
    vocabulary = ["the", "of", "and", "to", "in", "is", *(f"{a}{b}{c}" for a in ("ma", "ti", "so", "re") for b in ("lo", "ke", "ni") for c in ("ra", "den", "vis", "t"))]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    clean = ["\n".join(sentence(40) for _ in range(4)) for _ in range(30)]
    item = sentence(40)
    near = clean[0].replace("\n", " ").split()
    near[5] = "changed"
    texts = [*clean, clean[1], clean[0].replace("\n", " "), " ".join(near), f"{sentence(60)}\n{item}", None, "", "too short"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert sorted(kept.dtypes) == sorted(docs.dtypes), name
    # The copy loses all of its lines; line ends don't matter for the two near copies of the first document.
    assert sorted(r.doc_id for r in kept.collect()) == [*range(30)]
    final = corpus_pipeline.run(spark, scratch)
    assert final.count() == 30 and final.filter(~F.col("lossless")).count() == 0


def test_near_copies_from_a_similarity_of_four_fifths_go(spark, scratch):
    words = [f"word{i}" for i in range(100)]
    changed = lambda *places: " ".join("changed" if i in places else w for i, w in enumerate(words))
    # Of 96 shingles each, 86 and 81 are shared: similarities of 0.81 and 0.73.
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate([changed(), changed(30, 60)])], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, scratch).collect()] == [0]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate([changed(), changed(20, 40, 60)])], SCHEMA)
    assert corpus_pipeline.near_dedup(spark, docs, scratch).count() == 2


def test_stages_of_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0


def test_stages_take_any_further_columns(spark, scratch):
    """Columns may have the names that operators give to their own, and rows may repeat an id."""
    words = [" ".join(f"word{(i * 7 + j * j) % 97}x{i}" for j in range(80)) for i in range(6)]
    own = "_doc string, _lines string, _hits string, _quality string, _removed string, dropped string"
    rows = [(i, t, "en", "s", len(t), *"abcdef") for i, t in [*enumerate(words), (0, words[0])]]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {own}")
    spark.createDataFrame([("q", words[5])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert sorted(kept.dtypes) == sorted(docs.dtypes), name
        assert all(tuple(r[c] for c in own.replace(" string", "").split(", ")) == tuple("abcdef") for r in kept.collect()), name
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, 1, 2, 3, 4]
