"""Delimited text files: film listings, genres, ratings, page records and bike hours.

Files are UTF-8 without a header; bytes that are no UTF-8 become replacement
characters.  Lines that cannot be used come back with the file they are from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BROKEN = "_broken"


def write_lines(df: DataFrame, sep: str, path: str) -> None:
    """One line for each row, in row order; arrays give one field for each element.

    Nulls become empty fields, and a separator or line break inside a field becomes a space.
    """

    def clean(value: Column) -> Column:
        return F.translate(F.coalesce(value.cast("string"), F.lit("")), f"{sep}\r\n", "   ")

    fields = [F.transform(f.name, clean) if isinstance(f.dataType, T.ArrayType) else clean(F.col(f.name)) for f in df.schema]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.text(path, lineSep="\n")


def _clean(line: str) -> Column:
    return F.rtrim(F.make_valid_utf8(line), F.lit("\r"))


def _lines(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Lines that are not blank, with their file; if ``ordered``, also with a value ``at`` that orders them by file name and place."""
    lines = spark.read.schema("value string").text(path, lineSep="\n")
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    return lines.withColumns(({"at": place} if ordered else {}) | {"file": F.col("_metadata.file_path"), "value": _clean("value")}).filter(F.trim("value") != "")


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """item_id, title and genre_flags from pipe-separated listings; the last line of a film counts.

    Fields are id, title, release date, video release date and URL, then one flag for each genre.
    """
    fields = _lines(spark, path, ordered=True).select("at", F.split("value", r"\|", -1).alias("f")).filter(F.size("f") > 1)
    flags = F.slice("f", F.lit(6), F.greatest(F.size("f") - 5, F.lit(0)))
    last = F.max(F.struct("at", F.get("f", F.lit(1)).alias("title"), flags.alias("genre_flags"))).alias("last")
    return fields.groupBy(F.get("f", F.lit(0)).cast("long").alias("item_id")).agg(last).select("item_id", "last.title", "last.genre_flags")


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """name and idx from a pipe-separated genre dictionary; lines without one of them are skipped."""
    fields = _lines(spark, path).select(F.split("value", r"\|", -1).alias("f"))
    named = fields.select(F.get("f", F.lit(0)).alias("name"), F.get("f", F.lit(1)).alias("idx")).filter("name <> '' and trim(idx) <> ''")
    return named.select("name", F.col("idx").cast("int"))


def read_rating_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, broken lines) of tab-separated files in folders ``fold=N/split=S``.

    A line holds user, film and rating; later fields are ignored.
    """
    lines = spark.read.schema("value string, fold int, split string").text(path, lineSep="\n")
    f = F.split("value", "\t", -1)
    # A carriage return at the end of a number doesn't matter to its cast.
    numbers = {name: F.get(f, F.lit(i)).try_cast(kind) for i, (name, kind) in enumerate({"user_id": "long", "item_id": "long", "rating": "double"}.items())}
    whole = F.lit(True)
    for number in numbers.values():
        whole &= number.isNotNull()
    broken = lines.filter(~whole).select(F.col("_metadata.file_path").alias("file"), _clean("value").alias("value"))
    return lines.filter(whole).select("fold", "split", *[n.alias(name) for name, n in numbers.items()]), broken.filter(F.trim("value") != "")


def read_records(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> tuple[DataFrame, DataFrame]:
    """(records with their file, lines that do not fit the schema); double quotes are ordinary characters."""
    declared = T.StructType([*schema.fields, T.StructField(_BROKEN, T.StringType())])
    record = F.from_csv("value", declared.toDDL(), {"sep": sep, "quote": "", "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": _BROKEN})
    rows = _lines(spark, path).select("file", record.alias("record")).select("record.*", "file")
    return rows.filter(F.col(_BROKEN).isNull()).drop(_BROKEN), rows.filter(F.col(_BROKEN).isNotNull()).select("file", F.col(_BROKEN).alias("value"))
