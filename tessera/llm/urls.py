"""URL filter: a list of host and path rules, and gradient-boosted trees for all other URLs.

The trees see lexical features only: lengths, depth, digit ratio, entropy,
parameters, and how often URLs under the same suffix were blocked among the
labelled ones.  Everything runs in DataFrame functions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Labelled URLs that the trees are trained on at most, chosen by hash.
TRAINING_ROWS = 10_000
#: Size of a table of suffixes that is sent to all tasks; a larger one is joined by a shuffle.
BROADCAST_BYTES = 16_000_000
ROUNDS = 15
DEPTH = 4
SEED = 5
#: Weight of the overall share of blocked URLs in that of one suffix.
SMOOTHING = 20

_FEATURES = ("length", "host_length", "path_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters", "suffix_blocked")


@dataclass(frozen=True)
class Rule:
    """A verdict (``block`` or ``allow``) for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) text between ``://`` and the next ``/``, ``?``, ``#`` or end; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def suffix_of(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    share = lambda c: (F.length(text) - F.length(F.replace(text, c))) / F.length(text)
    return F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def with_features(urls: DataFrame, url: Column, suffixes: DataFrame, usual: float) -> DataFrame:
    """``urls`` with the features of the trees.  A null URL counts as empty, and an unknown suffix as usual."""
    url = F.coalesce(url, F.lit(""))
    host, path = host_of(url), path_of(url)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    features = {
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": count(path, "/[^/]"),
        "labels": count(host, r"[^.]+"),
        "digits": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "hyphens": count(host, "-"),
        "entropy": _entropy(host),
        "parameters": count(url, r"[?&][^=&#]+="),
        "suffix_blocked": F.coalesce("_share", F.lit(usual)),
    }
    joined = urls.withColumn("_suffix", suffix_of(host)).join(suffixes, "_suffix", "left")
    return joined.withColumns(features).drop("_suffix", "_share")


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, and the smoothed share of blocked URLs of each suffix (``_suffix``, ``_share``).

    Without labelled URLs of both kinds there are no trees, and all URLs get the verdict of the known kind (else ``allow``).
    """

    trees: PipelineModel | None
    suffixes: DataFrame | None
    usual: float

    def score(self, urls: DataFrame, url_col: str) -> DataFrame:
        """``urls`` with a column ``prediction``, 1.0 for URLs to block."""
        if self.trees is None:
            return urls.withColumn("prediction", F.lit(float(self.usual == 1)))
        return self.trees.transform(with_features(urls, F.col(url_col), self.suffixes, self.usual)).drop(*_FEATURES, "features", "rawPrediction", "probability")


def train(labelled: DataFrame) -> UrlModel:
    """Fit on rows (url, label), label 1.0 for URLs to block."""
    labelled = labelled.select("url", F.col("label").cast("double").alias("label")).dropna()
    rows = materialize(labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS).coalesce(2))
    usual = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if not 0 < usual < 1:
        return UrlModel(None, None, usual)
    share = (F.sum("label") + SMOOTHING * usual) / (F.count("*") + SMOOTHING)
    suffixes = materialize(labelled.groupBy(suffix_of(host_of(F.col("url"))).alias("_suffix")).agg(share.alias("_share")))
    size = suffixes.agg(F.sum(F.octet_length("_suffix") + 16)).first()[0]
    suffixes = F.broadcast(suffixes) if size <= BROADCAST_BYTES else suffixes
    trees = GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, seed=SEED, featuresCol="features", labelCol="label")
    fitted = Pipeline(stages=[VectorAssembler(inputCols=list(_FEATURES), outputCol="features"), trees]).fit(materialize(with_features(rows, F.col("url"), suffixes, usual)))
    return UrlModel(fitted, suffixes, usual)


def judge_urls(pages: DataFrame, labelled: DataFrame, *, id_col: str = "page_id", url_col: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule and verdict (``block`` or ``allow``).

    The longest fitting rule decides; ``rule`` is null where none fits and the trees decide.
    """
    parts = pages.select(F.col(id_col), F.col(url_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = train(labelled).score(parts.withColumn("_rule", rule_of(F.col("host"), F.col("path"), rules)), url_col)
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select(id_col, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))
