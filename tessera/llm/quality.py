"""Quality rules: how far a text's make-up lies from that of its language.

For every language two reference histograms are summed over all documents: one
of character classes and one of common words.  A document is compared with the
references by Jensen-Shannon distance and has to be close to at least one of
them.  Short texts have noisy histograms, so each comparison needs a minimum
length.  Two plain rules come first: enough words, and not mostly repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.words import shingle_hashes, utf8, word_hashes
from tessera.session import ship_package, table_path

SYMBOLS = b"#*$%&|<>"
#: Words are counted in so many hashed bins; a common word outweighs all rare ones in its bin.
WORD_BINS = 4096


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules."""

    min_words: int = 50
    #: Largest percentage of words in repeated three-word windows.
    max_repeated: int = 50
    #: Bins with common words that are compared; all others count as one.
    common_words: int = 64
    class_distance: float = 0.3
    word_distance: float = 0.42
    #: Least length for the two comparisons.
    class_chars: int = 200
    word_words: int = 100


def _classes() -> np.ndarray:
    """Class of each UTF-8 byte; bytes within a character have none of their own."""
    table = np.full(256, 9, dtype=np.int64)
    for number, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" ", b"\t\n\r", b".,;:!?'\"()-")):
        table[list(members)] = number
    table[[c for c in range(128) if table[c] == 9]] = 6  # symbols and control characters
    table[0xC2] = 6  # signs of the Latin-1 block
    table[0xC3] = 7  # accented Latin letters
    table[0xC4:] = 8
    return table


CLASSES = _classes()


def class_counts(text: bytes) -> np.ndarray:
    """Number of characters in each of nine classes."""
    return np.bincount(CLASSES[np.frombuffer(text, dtype=np.uint8)], minlength=10)[:9].astype(np.int64)


def _bins(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(52)).astype(np.int64)


def distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, so 0 to 1) of a histogram from each row of ``references``."""
    p = counts / max(counts.sum(), 1)
    mean = (references + p) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / mean), 0) + np.where(references > 0, references * np.log2(references / mean), 0)
    return np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Histograms of a partition, as rows (lang, kind, bin, n)."""
    totals: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            if text:
                own = totals.setdefault(lang, [np.zeros(9, np.int64), np.zeros(WORD_BINS, np.int64)])
                own[0] += class_counts(text)
                own[1] += np.bincount(_bins(word_hashes(text.lower())), minlength=WORD_BINS)
    for lang, kinds in totals.items():
        for kind, counts in enumerate(kinds):
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array([kind] * len(at), pa.int32()), pa.array(at, pa.int32()), pa.array(counts[at], pa.int64())], ["lang", "kind", "bin", "n"])


@dataclass(frozen=True)
class References:
    """Reference histograms, a row for each language."""

    classes: np.ndarray
    #: Compared word bins, and their shares with that of all other words last.
    bins: np.ndarray
    words: np.ndarray


def fit_references(docs: DataFrame, limits: Limits, *, text_col: str, lang_col: str) -> References:
    """References over all documents; documents without language form one of their own.

    What reaches the driver is a fixed number of bins for each language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), F.col(text_col).alias("text"))
    counts = texts.mapInArrow(_count, "lang string, kind int, bin int, n long").groupBy("lang", "kind", "bin").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("lang", "kind"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "bin"))
    rows = counts.withColumn("share", F.col("n") / total).withColumn("place", place).filter(f"kind = 0 or place <= {limits.common_words}").collect()
    langs = sorted({r.lang for r in rows})
    bins = np.array(sorted({r.bin for r in rows if r.kind}), dtype=np.int64)
    classes, words = np.zeros((len(langs), 9)), np.zeros((len(langs), len(bins) + 1))
    for r in rows:
        if r.kind:
            words[langs.index(r.lang), np.searchsorted(bins, r.bin)] = r.share
        else:
            classes[langs.index(r.lang), r.bin] = r.share
    words[:, -1] = 1 - words.sum(axis=1)
    return References(classes, bins, words)


def judge(text: bytes | None, references: References, limits: Limits) -> dict:
    """Counts, distances and verdict of one text."""
    text = text or b""
    words = word_hashes(text)
    windows = shingle_hashes(words, 3) if len(words) >= 3 else words[:0]
    _, index, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), dtype=bool)
    again = count[index] > 1
    for i in range(3):
        repeated[i : i + len(again)] |= again
    lines, seen = 0, set()
    for line in text.split(b"\n"):
        if line in seen:
            lines += 1
        elif line.strip(b" \t\n\x0b\x0c\r"):
            seen.add(line)
    counts, n_repeated = class_counts(text), int(repeated.sum())
    failed = len(words) < limits.min_words or 100 * n_repeated > limits.max_repeated * len(words)
    near = {"class_distance": None, "word_distance": None}
    if len(references.classes) and counts.sum() >= limits.class_chars:
        near["class_distance"] = float(distances(counts, references.classes).min())
    if len(references.words) and len(words) >= limits.word_words:
        place = np.full(WORD_BINS, len(references.bins))
        place[references.bins] = np.arange(len(references.bins))
        own = np.bincount(place[_bins(word_hashes(text.lower()))], minlength=len(references.bins) + 1)
        # A bin that is common in another language alone belongs to the rest of this one.
        near["word_distance"] = min(float(distances(_folded(own, row), row[None, :])[0]) for row in references.words)
    odd = (near["class_distance"] or 0) > limits.class_distance or (near["word_distance"] or 0) > limits.word_distance
    return {
        "n_words": len(words),
        "word_chars": int(counts.sum()) - sum(text.count(bytes([c])) for c in b" \t\n\x0b\x0c\r"),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": lines,
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": not failed and not odd,
        **near,
    }


def _folded(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """``counts`` with the bins that a reference lacks added to the last one."""
    out = np.where(reference > 0, counts, 0)
    out[-1] += counts.sum() - out.sum()
    return out


_VERDICT = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, base_failed: boolean, kept: boolean, class_distance: double, word_distance: double>"


def with_quality(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", limits: Limits = Limits(), quality_col: str = "_quality") -> DataFrame:
    """``docs`` with a struct column ``quality_col`` that holds counts, distances and ``kept``.

    ``kept`` is false for texts under ``min_words`` words (null and empty ones
    too), for mostly repeated texts and for texts far from every language.  A
    distance is null where the text is too short for it.
    """
    ship_package(docs.sparkSession)
    references = fit_references(docs, limits, text_col=text_col, lang_col=lang_col)
    kind = pa.struct([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("class_distance", pa.float64()), ("word_distance", pa.float64())])

    def convert(texts: pa.Array) -> pa.Array:
        return pa.array([judge(text, references, limits) for text in utf8(texts)], kind)

    # Filters on the verdict must not be moved below what computes the text.
    return docs.withColumn(quality_col, F.arrow_udf(convert, _VERDICT).asNondeterministic()(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    return with_quality(docs).select("doc_id", "_quality.*")
