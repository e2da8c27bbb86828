"""Licence scan: identifier tags, notice phrases and licence expressions in texts.

An Aho-Corasick automaton finds all notice phrases and identifier tags of a
text in one pass over its words.  The expression after a tag
(``MIT OR (Apache-2.0 AND BSD-3-Clause)``) goes through a shunting-yard parser
that evaluates ``and``, ``or`` and ``with`` against a set of accepted licences.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import NORMAL
from tessera.llm.words import utf8
from tessera.session import ship_package, table_path

#: Notices whose places are reported, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices; they only add labels.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
#: Labels that a corpus may use without further terms than naming the source.
ACCEPTED = frozenset({"apache", "cc-by", "mit", "bsd", "isc", "bsl", "cc0"})

_EXPRESSION = re.compile(rb"spdx-license-identifier\s*:[ \t]*([^\r\n]*?)(?=[\r\n]|\Z|spdx-license-identifier)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?")
_BINDING = {"or": 1, "and": 2, "with": 3}
#: Licence families whose identifiers only differ in version, longest first.
_FAMILIES = ("cc-by-nc", "cc-by-sa", "cc-by-nd", "cc-by", "cc0", "apache", "agpl", "lgpl", "gpl", "mpl", "epl", "bsl", "bsd", "isc", "mit")


def family(identifier: str) -> str:
    """Label of a licence identifier: ``Apache-2.0`` gives ``apache``; unknown ones stay, lower-cased."""
    name = identifier.lower()
    return next((f for f in _FAMILIES if name == f or name.startswith((f"{f}-", f"{f}+"))), name)


def leading_expression(text: str) -> str:
    """The licence expression that a text starts with, up to the first token or sign that cannot continue it."""
    start, end, operand, depth = None, 0, False, 0
    for match in _TOKEN.finditer(text):
        token = match[0].lower()
        closes = token == ")"
        fits = operand and (depth > 0 or not closes) if closes or token in _BINDING else not operand
        if not fits or start is not None and text[end : match.start()].strip(" \t\"'`"):
            break
        start, end = match.start() if start is None else start, match.end()
        depth += (token == "(") - closes
        operand = closes or token != "(" and token not in _BINDING
    return text[start or 0 : end]


def postfix(expression: str) -> list[str]:
    """Licence expression in postfix order, by operator precedence; raises ValueError if it is malformed."""
    out, waiting, operand = [], [], False
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _BINDING:
            if not operand:
                raise ValueError(f"operator without left side: {token}")
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting or not operand:
                raise ValueError("unbalanced brackets")
            waiting.pop()
        elif operand:
            raise ValueError(f"operator missing before {token}")
        elif token == "(":
            waiting.append(token)
        else:
            out.append(token)
            operand = True
    if not operand or "(" in waiting:
        raise ValueError("incomplete expression")
    return out + waiting[::-1]


def evaluate(expression: str, accepted: frozenset[str] = ACCEPTED) -> tuple[set[str], bool]:
    """Labels that an expression names, and whether accepted licences alone can satisfy it.

    ``with`` adds an exception to the licence on its left and leaves its verdict unchanged.
    """
    values: list[tuple[set[str], bool]] = []
    for token in postfix(expression):
        if token in _BINDING:
            (right, second), (left, first) = values.pop(), values.pop()
            values.append((left, first) if token == "with" else (left | right, first and second if token == "and" else first or second))
        else:
            values.append(({family(token)}, family(token) in accepted))
    return values[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for phrase in {**PHRASES, **MORE_PHRASES, TAG: ""}:
        out.add_word(f" {phrase} ", phrase)
    out.make_automaton()
    return out


def scan(text: bytes | None) -> dict:
    """Places, labels, expressions and verdict of one text.

    The score is 1 for a readable expression, 0.9 for a notice alone, 0.5 for a tag
    with an unreadable expression and 0 if nothing is found.
    """
    text = text or b""
    words = text.translate(NORMAL).split()
    normal = f" {b' '.join(words).decode('latin-1')} "
    places, base, more, tagged, at, word = [], set(), set(), False, 0, 0
    hits = sorted((end + 1 - len(phrase) - 2, phrase) for end, phrase in _automaton().iter(normal))
    for start, phrase in hits:
        word += normal.count(" ", at, start)
        at = start
        if phrase in PHRASES:
            places.append(word)
            base.add(PHRASES[phrase])
        tagged |= phrase == TAG
        more |= {MORE_PHRASES[phrase]} if phrase in MORE_PHRASES else set()
    labels, accepted, read = base | more, [(base | more) <= ACCEPTED] if base | more else [], []
    for match in _EXPRESSION.findall(text) if tagged else []:
        expression = leading_expression(match.decode(errors="replace"))
        try:
            named, fits = evaluate(expression)
        except ValueError:
            continue
        read.append(expression)
        labels |= named
        accepted.append(fits)
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": 1.0 if read else 0.9 if labels else 0.5 if tagged else 0.0,
        "expressions": read,
        "accepted": all(accepted) if accepted else None,
    }


def _scan_all(texts: pa.Array) -> pa.Array:
    kind = pa.struct([(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")] + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("expressions", pa.list_(pa.string())), ("accepted", pa.bool_())])
    return pa.array([scan(text) for text in utf8(texts)], kind)


_FOUND = "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: string, labels: string, score: double, expressions: array<string>, accepted: boolean>"


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, word count, places of notices, labels, score, expressions.

    ``first_word`` and ``last_word`` count words from 0.  ``accepted`` is null if
    no licence is found, else whether all of them are acceptable.  A null text
    counts as empty; unreadable expressions are left out.
    """
    ship_package(docs.sparkSession)
    found = F.arrow_udf(_scan_all, _FOUND)(F.col(text_col)).alias("_found")
    return docs.select(F.col(id_col), found).select(id_col, "_found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
