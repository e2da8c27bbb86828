"""Language identification by nearest centroid.

Texts become TF-IDF vectors of hashed character n-grams with length 1.  For each
language a few centroids are fitted by spherical k-means, since one language
covers several kinds of text.  A text gets the language of the centroid with
the largest cosine; texts that lie further from it than nearly all texts it was
fitted on are marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import utf8
from tessera.session import ship_package, table_path

DIMENSIONS = 4096
CENTROIDS = 4
#: Labelled texts per language that the model is fitted on.
SAMPLE = 400
#: Groups of input partitions that choose texts before one task per language does.
PARTS = 256
UNKNOWN = "und"

_SPACED = bytes(32 if c < 65 or 91 <= c < 97 or 123 <= c < 128 else c for c in range(256))


def term_counts(text: str) -> np.ndarray:
    """Counts of hashed letter runs of one to three bytes, words padded by blanks."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_SPACED).split()) + b" ", dtype=np.uint8).astype(np.uint32)
    two = data[:-1] << np.uint32(8) | data[1:]
    three = two[:-1] << np.uint32(8) | data[2:]
    out = np.zeros(DIMENSIONS, dtype=np.int64)
    for size, grams in ((1, data), (2, two), (3, three)):
        hashed = (grams + np.uint32(size << 24)) * np.uint32(2654435761)
        out += np.bincount(hashed >> np.uint32(20), minlength=DIMENSIONS)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of all languages; ``limit`` is the least cosine accepted for each."""

    idf: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    limit: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Nearest language, cosine and rejection of each text; ``und`` without any letter."""
        lang, score, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        usable = [i for i, t in enumerate(texts) if t and len(self.langs) and any(map(str.isalpha, t))]
        for low in range(0, len(usable), 256):
            rows = usable[low : low + 256]
            cosine = _unit(np.log1p(np.stack([term_counts(texts[i]) for i in rows])) * self.idf).astype(np.float32) @ self.centroids.T
            best = cosine.argmax(axis=1)
            score[rows] = np.clip(cosine[np.arange(len(rows)), best], 0, 1)
            rejected[rows] = score[rows] < self.limit[best]
            for i, b in zip(rows, best, strict=True):
                lang[i] = self.langs[b]
        return lang, score, rejected


def _cluster(vectors: np.ndarray, k: int, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from well separated starts: centroids and the nearest one of each row."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))]))
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def fit_language_model(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on up to ``sample`` whole texts of each language, chosen by a hash of the id.

    Rows without text or language are left out.  Each language is clustered in a task of its own.
    The model is the same however the rows are partitioned.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna(subset=["text", "lang"])
    picked = known.select("id", "lang", (F.spark_partition_id() % PARTS).alias("part"))
    # First rows of parts, then of those: no task gets rows from every partition of a large corpus.
    for keys in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id"))
        picked = picked.withColumn("place", place).filter(F.col("place") <= sample).drop("place")
    texts = known.join(picked.select("id", "lang").distinct(), ["id", "lang"], "left_semi")

    def counts(rows: pa.Array) -> pa.Array:
        return pa.array([np.log1p(term_counts(t.decode())).astype(np.float32) for t in utf8(rows)], pa.list_(pa.float32()))

    vectors = texts.select("lang", F.xxhash64("id", "text").alias("order"), F.arrow_udf(counts, "array<float>")("text").alias("tf"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        # Clusters depend on the first row, and rows arrive in any order.
        tf = np.stack(group.sort_values("order")["tf"].to_numpy())
        # Inverse document frequencies need all languages; each task returns its part of them.
        centres, nearest = _cluster(_unit(tf), centroids)
        rows = [tf[nearest == i] for i in range(len(centres)) if (nearest == i).any()]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "n": [len(r) for r in rows], "df": [(r > 0).sum(axis=0).astype(np.float32) for r in rows], "mean": [r.mean(axis=0) for r in rows], "spread": [np.quantile(_unit(r) @ _unit(r.mean(axis=0)), 0.005) for r in rows]})

    parts = vectors.groupBy("lang").applyInPandas(fit, "lang string, n long, df array<float>, mean array<float>, spread double").orderBy("lang", "n", "spread").collect()
    if not parts:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(0))
    total = sum(p.n for p in parts)
    idf = np.log((1 + total) / (1 + np.sum([p.df for p in parts], axis=0))) + 0.1
    means = _unit(np.array([p["mean"] for p in parts]) * idf).astype(np.float32)
    return LanguageModel(idf, means, [p.lang for p in parts], 0.5 * np.array([p.spread for p in parts]))


def with_language(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", language_col: str = "_language") -> DataFrame:
    """``docs`` with a struct column: ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Null texts and texts without a letter are ``und`` with score 0, and rejected.
    """
    ship_package(docs.sparkSession)

    def convert(texts: pa.Array) -> pa.Array:
        lang, score, rejected = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)], ["lang_pred", "score", "rejected"])

    # Filters on the language must not be moved below what computes the text.
    found = F.arrow_udf(convert, "struct<lang_pred: string, score: double, rejected: boolean>").asNondeterministic()
    return docs.withColumn(language_col, found(F.col(text_col)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from fitting."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "_language.*")
