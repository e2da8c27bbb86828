"""Secret scan: candidates from texts, judged by a random forest.

Candidates are long unbroken strings with digits, also inside code, JSON and
URLs, and whatever a credential name or the user part of a URL introduces.  The forest removes false
positives such as checksums, ids and card-like numbers.  It looks at length,
changes between kinds of characters, how much of the string is made of common
words, the path, and the neighbouring words, and is trained on labelled
findings.  Everything runs in DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

MIN_LENGTH = 16
#: The same for values that a credential name introduces; they may hold any signs and need no digit.
MIN_NAMED_LENGTH = 6
DICTIONARY_WORDS = 300
#: Labelled findings that the forest is trained on at most.
TRAINING_ROWS = 20_000
TREES = 30
SEED = 11

_EDGES = r"^[^A-Za-z0-9]+|[^A-Za-z0-9=]+$"
#: Words that come before credentials, and before strings that only look like them.
CREDENTIAL_WORDS = "token|secret|passw|pwd|api.?key|access.?key|credential|auth|bearer"
HARMLESS_WORDS = "commit|sha|md5|checksum|digest|uuid|etag|revision|hash|order|invoice"
TEST_PATHS = "test|example|fixture|mock|sample"

#: Places inside a word where a value can start: at quotes, and after signs and brackets.
_CUT = r"""(?=["'])|(?<=[=:(){}\[\]<>,;@&?])(?=[^=>])"""
#: A credential name with its sign, and the user name of a URL with its colon.
_NAME = rf"""(?i)(?!authors?\b)(?:{CREDENTIAL_WORDS})[\w.-]{{0,40}}["'\]]*\s*(?:=>|[:=]+)"""
_USER = r"//[^/:@\s]{0,100}:"
#: How far a value can reach after a credential name, and a password after a user name.
_NAMED_VALUE = r"""^(?:"[^"]*"?|'[^']*'?|[^"',;&]+)"""
_PASSWORD = r"""^([^/\s"']+)@"""

_FEATURES = ("length", "digits", "uppers", "changes", "symbols", "covered", "test_path", "credential", "harmless", "assigned", "quoted")


def candidates(docs: DataFrame, *, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """Rows (id, path, word, before, after, raw, value): strings that may be secrets, and the text around them.

    ``word`` counts blank-separated words from 0; one word can hold several values.
    ``before`` ends with what stands before the value in its own word.  Null texts have none.
    """
    words = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.split(text_col, r"\s+").alias("words"))

    def around(word: Column, i: Column) -> Column:
        before = F.array_join(F.slice("words", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2))), " ")
        long = (F.length(word) >= MIN_LENGTH) & word.rlike("[0-9]")
        inside = word.rlike("[=:]") & (word.rlike(_NAME) | word.rlike(_USER))
        named = F.get("words", i - 1).rlike("[=:>]$") & before.rlike(f"{_NAME}$")
        return F.when(long | inside | named, F.struct(i.alias("word"), before.alias("near"), F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"), F.split(word, _CUT).alias("parts")))

    def value_at(part: Column, j: Column) -> Column:
        own = F.array_join(F.slice("parts", F.greatest(j - 3, F.lit(1)), F.least(j, F.lit(4))), "")
        before = F.when(j == 0, F.col("near")).otherwise(F.concat("near", F.lit(" "), own))
        # A value can span any number of parts.  Only what belongs to it is kept, so rows together are no longer than the text.
        following = F.array_join(F.slice("parts", j + 1, F.size("parts")), "")
        rest = F.when(before.rlike(f"{_NAME}$"), F.regexp_extract(following, _NAMED_VALUE, 0)).when(before.rlike(f"{_USER}$"), F.regexp_extract(following, _PASSWORD, 0))
        return F.struct(before.alias("before"), part.alias("part"), (j + 1 == F.size("parts")).alias("last"), rest.alias("rest"))

    found = words.select("id", "path", F.explode(F.array_compact(F.transform("words", around))).alias("c")).select("id", "path", "c.*")
    found = found.select("id", "path", "word", "after", F.explode(F.transform("parts", value_at)).alias("v")).select("id", "path", "word", "v.before", "after", "v.part", "v.last", "v.rest")
    plain = F.regexp_replace("part", _EDGES, "")
    plain = F.when(plain.rlike(rf"^[A-Za-z0-9+/_.=-]{{{MIN_LENGTH},}}$") & plain.rlike("[0-9]"), plain)
    quoted = F.regexp_extract("rest", r"""^(["'])(.*?)(?:\1|$)""", 2)
    bare = F.regexp_replace(F.regexp_extract("rest", r"""^[^"',;&]+""", 0), r"[)}\]>.]+$", "")
    long_enough = lambda value: F.when((F.length(value) >= MIN_NAMED_LENGTH) & ~value.rlike("(?i)^(bearer|basic|digest)$"), value)
    named = F.coalesce(long_enough(quoted), F.when(F.col("last"), plain), long_enough(bare))
    password = F.regexp_extract("rest", _PASSWORD, 1)
    value = F.when(F.col("before").rlike(f"{_NAME}$"), named).when(F.col("before").rlike(f"{_USER}$") & (password != ""), password).otherwise(plain)
    return found.select("id", "path", "word", "before", "after", F.col("part").alias("raw"), value.alias("value")).filter("value is not null")


def common_words(found: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent plain words of three letters or more next to findings."""
    words = found.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")).alias("w")).filter("length(w) >= 3")
    return [r.w for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(count).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Findings with the features of the forest."""
    value, before = F.col("value"), F.lower("before")
    share = lambda pattern: F.length(F.regexp_replace(value, f"[^{pattern}]", "")) / F.length(value)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    flag = lambda c: c.cast("double")
    features = {
        "length": F.length(value).cast("double"),
        "digits": share("0-9"),
        "uppers": share("A-Z"),
        "changes": (F.length(kinds) - 1) / F.length(value),
        "symbols": share("+/_.=-"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), words, "")) / F.length(value),
        "test_path": flag(F.lower("path").rlike(TEST_PATHS)),
        "credential": flag(before.rlike(f"{CREDENTIAL_WORDS}|{_USER}$")),
        "harmless": flag(before.rlike(HARMLESS_WORDS)),
        "assigned": flag(before.rlike("[=:]$")),
        "quoted": flag(F.col("raw").rlike("^[\"']")),
    }
    return found.withColumns(features)


def train(labelled: DataFrame, dictionary: list[str]) -> PipelineModel:
    """Fit the forest on findings with a ``label`` (1.0 for a secret), up to ``TRAINING_ROWS`` chosen by hash."""
    rows = with_features(labelled, dictionary).select(*_FEATURES, "label").orderBy(F.xxhash64("value", "before")).limit(TRAINING_ROWS)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=SEED, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=list(_FEATURES), outputCol="features"), forest]).fit(materialize(rows))


def scan_secrets(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """Judge candidates: id, word, kind of neighbourhood, digest of the value, score and verdict.

    The value itself is not returned, only its length and SHA-256.  ``score`` is the
    share of trees that call it a secret, and ``is_secret`` is true from a half on.
    Without labelled findings of both kinds there is nothing to learn, and every candidate counts as a secret with score 1.
    """
    dictionary = common_words(found)
    if labelled.select("label").distinct().count() == 2:
        scored = train(labelled, dictionary).transform(with_features(found, dictionary))
        score = vector_to_array("probability")[1]
    else:
        scored, score = found, F.lit(1.0)
    return scored.select("id", "word", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), score.alias("score"), (score >= 0.5).alias("is_secret"))
