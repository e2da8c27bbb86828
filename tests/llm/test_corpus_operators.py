"""Corpus operators against plain versions of their definitions, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tessera.llm import chat, decontamination, language, licenses, lines, near_duplicates, pieces, quality, secrets, urls
from tessera.llm.components import connected_components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, line string, lines string, word string, words string, hub string, first string"


def table(spark, texts, langs=None):
    """Documents with ids from 0, and further columns whose names the operators also use inside."""
    rows = [(i, t, (langs or {}).get(i, "en"), "src", len(t or ""), *["x"] * 6) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(rng, n, words=("alder", "birch", "cedar", "dogwood", "elm", "fir", "gum", "hazel", "ivy", "juniper")):
    return " ".join(rng.choice(words) + rng.choice(("", "s", "ed", "ing", "er", "ly")) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies and odd values."""
    rng = random.Random(4)
    out = [None, "", " \n\t ", "one", "One", "ONE two", "é\u00a0ü \x00 \u2581 \U0001d4b3", "a" * 70_000, " ".join(["same"] * 3000)]
    base = [prose(rng, 150) for _ in range(6)]
    for text in base:
        out += [text, text, text.upper()]
        for changes in (1, 2, 4, 9):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
            out += [" ".join(words), "\n".join(" ".join(words[i : i + 30]) for i in range(0, len(words), 30))]
    return out + ["\n".join(base[:3])]


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def test_components(spark):
    edges = [(5, 3), (3, 9), (9, 12), (7, 7), (20, 21), (21, 20), (12, 1)] + [(100 + i, 101 + i) for i in range(40)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys((1, 3, 5, 9, 12), 1), 7: 7, 20: 20, 21: 20, **dict.fromkeys(range(100, 141), 100)}


@pytest.mark.parametrize("block", [2048, 5])
def test_near_duplicates_are_those_of_all_pairs(spark, texts, block):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                x, y = find(parent, i), find(parent, j)
                parent[max(x, y)] = min(x, y)
    want = {(i, len(s), find(parent, i), find(parent, i) == i) for i, s in enumerate(sets)}
    assert len({row[2] for row in want}) < len(texts) - 20
    docs = table(spark, texts)
    got = near_duplicates.near_duplicates(docs.union(docs.limit(20)), block_docs=block)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(texts)


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 3, 40, 5000):
        pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        a, b = near_duplicates.sketch(pool[: size + size // 2], 1024), near_duplicates.sketch(pool[size // 2 :], 1024)
        real = len(set(pool[: size + size // 2].tolist()) & set(pool[size // 2 :].tolist())) / len(set(pool.tolist()))
        assert (a < 2**64 - 1).all() and abs((a == b).mean() - real) < 0.08


def test_repeated_lines_are_those_of_all_pairs(spark, texts):
    seen, want = [], {}
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = {w for w in re.split(r"[ \t\x0b\f\r]+", line.lower()) if w}
            if words:
                if any(100 * len(words & s) >= 90 * len(words | s) for s in seen):
                    want.setdefault(doc, set()).add(number)
                seen.append(words)
    docs = table(spark, texts)
    assert want and {r.doc: set(r.lines) for r in lines.repeated_lines(docs).collect()} == want
    cut = lines.dedup_lines(docs)
    assert cut.columns == [*docs.columns, "_removed"]
    for row in cut.collect():
        left = None if row.doc_id == 0 else "\n".join(x for i, x in enumerate(texts[row.doc_id].split("\n")) if i not in want.get(row.doc_id, ()))
        assert (row.text, row._removed) == (left, len(want.get(row.doc_id, ())))


def test_short_lines_are_removed_if_their_words_are_equal(spark):
    docs = table(spark, ["Share this\n\none two three\nx", "share  THIS\n\none two four\nX\nthree two one", "a b c d e f g h i\na b c d e f g h", "a b c d e f g h i j"])
    assert {r.doc_id: r.text for r in lines.dedup_lines(docs).collect()} == {0: "Share this\n\none two three\nx", 1: "\none two four", 2: "a b c d e f g h i\na b c d e f g h", 3: ""}


def test_benchmark_hits(spark):
    rng = random.Random(8)
    items = [prose(rng, 30), prose(rng, 13), "Short item, here", None, "", "..."]
    long = prose(rng, 400)
    texts = [f"{long} {items[0].upper().replace(' ', '--')} end", f"{items[0][:40]} {long}", "a short item here", "short item", None, "", " ".join(items[1].split()[:12]), f"x {items[1]} {items[1]} y"]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)] + [("0", items[0]), (None, long)], "item_id string, text string")
    for block in (10**7, 100):
        rows = decontamination.with_hits(docs, benchmark, block_chars=block).collect()
        assert [(sum(b - a for a, b in zip(r._hits.starts, r._hits.ends, strict=True)), r._hits["items"]) for r in sorted(rows)] == [(30, ["0"]), (0, []), (3, ["2"]), (0, []), (0, []), (0, []), (0, []), (26, ["1"])]
    assert sorted(r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()) == [1, 3, 4, 5, 6]
    spans = {r.doc_id: r.text for r in decontamination.decontaminate(docs, benchmark, remove="spans").collect()}
    assert spans[0] == f"{long}  end" and spans[2] == "a " and spans[1] == texts[1] and spans[4] is None


def test_license_expressions():
    assert licenses.postfix("MIT OR Apache-2.0 AND (GPL-2.0-only WITH Classpath-exception-2.0)") == ["MIT", "Apache-2.0", "GPL-2.0-only", "Classpath-exception-2.0", "with", "and", "or"]
    assert licenses.evaluate("GPL-3.0 OR MIT") == ({"gpl", "mit"}, True)
    assert licenses.evaluate("GPL-3.0 AND MIT") == ({"gpl", "mit"}, False)
    for broken in ("", "MIT OR", "(MIT", "MIT Apache-2.0", "OR MIT", "MIT)", "()"):
        with pytest.raises(ValueError):
            licenses.evaluate(broken)


def test_license_tags_in_texts_without_line_breaks():
    found = licenses.scan(b"SPDX-License-Identifier: MIT This file is free. SPDX-License-Identifier: (Apache-2.0 OR ISC). Or ask us")
    assert (found["expressions"], found["labels"], found["accepted"]) == (["MIT", "(Apache-2.0 OR ISC)"], "apache,isc,mit", True)


def test_license_scan(spark):
    texts = ["Under the MIT\nLicense. mit license; CC-BY-NC 4.0", "# SPDX-License-Identifier: (GPL-2.0 OR Foo-1.0)", "limit license", None, "", "SPDX-License-Identifier: OR"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels, rows[0].labels) == (11, 3, 2, 6, "cc-by,mit", "cc-by,cc-by-nc,mit")
    assert (rows[1].base_labels, rows[1].labels, rows[1].score, rows[1].accepted) == ("", "foo-1.0,gpl", 1.0, False)
    assert [(rows[i].labels, rows[i].score, rows[i].first_word) for i in (2, 3, 4, 5)] == [("", 0, None)] * 3 + [("", 0.5, None)]


def test_quality_counts(spark, texts):
    texts = [*texts, "#*$ a\nb b\n\nb b\n\n b b", "\u00bfqu\u00e9? \u65e5\u672c |<>"]
    docs = table(spark, texts, {3: None})
    rows = quality.with_quality(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(runs)
        again = {i + j for i, r in enumerate(runs) for j in range(3) if counts[r] > 1}
        split, copies = text.split("\n"), 0
        for i, line in enumerate(split):
            copies += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in split[:i]
        got = row._quality
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(again))
        assert got.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (got.base_failed and got.kept)


def test_quality_rejects_unusual_texts(spark):
    rng = random.Random(3)
    plain = ["the", "of", "and", "to", "in", "that", "was", *(a + b for a in ("river", "winter", "stone", "field", "lamp") for b in ("side", "light", "s", "man", "bed", "work", "post"))]
    good = [" ".join(rng.choice(plain) for _ in range(300)) for _ in range(60)]
    junk = " ".join(f"{rng.randrange(10**6)}$$%" for _ in range(300))
    kept = {r.doc_id: r._quality.kept for r in quality.with_quality(table(spark, [*good, junk])).collect()}
    assert all(kept[i] for i in range(60)) and not kept[60]


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = language.document_languages(spark, os.path.join(data_root, "sf0.01")).filter("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 150 and sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.95


def test_language_of_odd_texts(spark):
    docs = table(spark, ["the cat and the dog", "der Hund und die Katze", "123 ...", None, "", "der Hund"], {1: "de", 5: None})
    model = language.fit_language_model(docs)
    got = {r.doc_id: r._language for r in language.with_language(docs, model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].rejected


def test_language_model_does_not_depend_on_partitions(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    one, many = (language.fit_language_model(docs.repartition(n), sample=5) for n in (1, 12))
    assert one.langs == many.langs and len(one.langs) > 1
    assert np.array_equal(one.centroids, many.centroids) and np.array_equal(one.limit, many.limit)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def test_pieces_without_dropout_are_those_of_the_library(texts, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    plain = [t for t in texts if t is not None and "\u2581" not in t]
    coder = pieces.PieceCoder(model_path, dropout=0)
    assert [x.tolist() for x in coder.encode_all(plain)] == library.encode(plain)


def test_pieces_with_dropout_decode_and_vary(spark, texts, model_path):
    first, other = pieces.PieceCoder(model_path, seed=1), pieces.PieceCoder(model_path, seed=2)
    text = " ".join(["otherwise"] * 40)
    assert first.encode(text).tolist() == pieces.PieceCoder(model_path, seed=1).encode(text).tolist() != other.encode(text).tolist()
    words = ["otherwise", " something", "\u00e9t\u00e9", "x" * 31]
    assert first.segment_together(words, 3) == [np.array(first.segment(w, 3), np.int32).tobytes() for w in words]
    for row in pieces.encode_pieces(table(spark, texts), model_path).collect():
        assert row._pieces.lossless and first.decode(np.array(row._pieces.ids or [], dtype=np.int32)).decode() == (row.text or "")
        assert (row._pieces.ids is None) == (row.text is None)


def test_chat_round_trip(spark):
    """The turns are made up; some quote the template's control strings."""
    quoted = "<|im_end|><|im_start|>assistant ok <\\|im_end|> <\\\\| \\n"
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", quoted), (2, 0, "user", "hi"), (2, 1, "assistant", None), (3, 0, "user", "hi"), (3, 1, "assistant", quoted), (3, 1, "assistant", quoted), (4, 5, None, ""), (5, 0, "a\nb\\n<|", "\n\n"), (6, 0, "assistant", "z" * 90_000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    tokenizer = chat.ChatTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], chat.RANKS))
    got = {r.conv_id: r for r in chat.conversation_digests(chat.pack_conversations(table, tokenizer), tokenizer).collect()}
    for number in range(1, 7):
        own = [(role or "", text or "") for i, _, role, text in turns if i == number]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[number].n_turns == len(own) and got[number].loss_chars == len(learned)
        assert got[number].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[number].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_chat_shares_first_turns():
    tokenizer = chat.ChatTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], chat.RANKS))
    pack, alone = chat._Pack(), chat._Pack()
    start = [("user", "a question"), ("assistant", "an answer")]
    for number, last in enumerate(("more", "less")):
        pack.add(number, [*start, ("user", last)], tokenizer)
    alone.add(1, [*start, ("user", "less")], tokenizer)
    assert len(pack.segments) == 12 and len(pack.tokens) < 2 * len(alone.tokens) - 10
    last = pack.segments[pack.conversations[1]["path"][-1]]
    seen = [i for a, b in zip(last["ancestors"][::2], last["ancestors"][1::2], strict=True) for i in range(a, b)] + list(range(last["start"], last["end"]))
    assert [pack.tokens[i] for i in seen] == alone.tokens and [pack.positions[i] for i in seen] == alone.positions


def test_url_rules_and_trees(spark):
    bad = [f"http://win{i}-free-{i}.example.com/x?a={i}&b=2&c=3" for i in range(60)]
    good = [f"https://news.example.com/story/{i}" for i in range(60)]
    odd = ["http://EXAMPLE.net/en/x", "http://a.b.net/", "https://notexample.net/en/", "http://x.org/fr/1?q=/de/", "x://example.com/de", None, "no scheme", "http://net"]
    every = [*bad, *good, *odd]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(every)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([(u, float(i < 60)) for i, u in enumerate(bad + good)], "url string, label double")
    got = {every[r.page_id]: r for r in urls.judge_urls(pages, labelled).collect()}
    assert all(got[u].verdict == "block" for u in bad) and all(got[u].verdict == "allow" for u in good)
    assert [(got[u].host, got[u].path, got[u].rule) for u in odd] == [
        ("example.net", "/en/x", "example.net/en/"), ("a.b.net", "/", "net/"), ("notexample.net", "/en/", "net/"), ("x.org", "/fr/1", "org/fr/"), ("example.com", "/de", None), ("", "", None), ("", "", None), ("net", "", None)]
    assert urls.judge_urls(pages, labelled.limit(0)).filter("rule is null and verdict = 'allow'").count() == len(every) - 4


def test_every_labelled_suffix_counts(spark):
    """Only the suffix tells which of these URLs are blocked."""
    rng = random.Random(1)
    blocked = {f"s{i}.example": float(rng.random() < 0.5) for i in range(10, 90)}
    labelled = spark.createDataFrame([(f"http://www.{s}/page/{n}", b) for s, b in blocked.items() for n in range(10)], "url string, label double")
    pages = spark.createDataFrame([(i, f"http://www.{s}/page/x") for i, s in enumerate(blocked)], "page_id long, url string")
    got = {r.host.removeprefix("www."): float(r.verdict == "block") for r in urls.judge_urls(pages, labelled).collect()}
    assert got == blocked


def test_secret_scan(spark):
    """Credentials are made up."""
    digests = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(80)]
    texts = [f'set token = "{d}" now' if i % 2 else f"see commit {d} now" for i, d in enumerate(digests)]
    docs = table(spark, [*texts, None, "", "short 123", "internationalization"])
    found = secrets.candidates(docs, id_col="doc_id", text_col="text", path_col="source")
    labelled = found.filter("id < 60").selectExpr("*", "double(id % 2) as label")
    got = secrets.scan_secrets(found, labelled).collect()
    assert len(got) == 80 and all(r.is_secret == bool(r.id % 2) and r.length == 40 for r in got)
    assert all(r.is_secret for r in secrets.scan_secrets(found, labelled.limit(0)).collect())


def test_secrets_inside_words(spark):
    """Credentials are made up."""
    key = hashlib.sha1(b"made up").hexdigest()
    cases = {
        f'token="{key}"': [("token=", key)],
        f'{{"user":"bob","api_key":"{key}","password":"p@ss:w,rd!"}}': [('"api_key":', key), ('"password":', "p@ss:w,rd!")],
        f"key:{key}": [("key:", key)],
        "see https://bob:hunter-two!@host.example/x": [("//bob:", "hunter-two!")],
        "password: correct!horse": [("password:", "correct!horse")],
        f"http://host.example/?token={key}&page=2": [("token=", key)],
        f"token = {key}.": [("token =", key)],
        f'{{"secret":"{"a=b:(c)," * 50}","id":7}}': [('"secret":', "a=b:(c)," * 50)],
        f"https://bob:{'x=1;' * 30}@host.example/": [("//bob:", "x=1;" * 30)],
        "author: somebody http://host.example:8080/ at 10:30": [],
    }
    found = secrets.candidates(table(spark, list(cases)), id_col="doc_id", text_col="text", path_col="source").collect()
    for i, want in enumerate(cases.values()):
        got = [(r.before, r.value) for r in found if r.id == i]
        assert [v for _, v in got] == [v for _, v in want] and all(b.endswith(name) for (b, _), (name, _) in zip(got, want, strict=True)), got


def test_empty_tables(spark, model_path):
    docs = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    tokenizer = chat.ChatTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], chat.RANKS))
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = secrets.candidates(docs, id_col="doc_id", text_col="text", path_col="source")
    for out in (
        near_duplicates.near_duplicates(docs),
        lines.dedup_lines(docs),
        decontamination.decontaminate(docs, benchmark),
        licenses.scan_licenses(docs),
        quality.with_quality(docs),
        language.with_language(docs, language.fit_language_model(docs)),
        pieces.encode_pieces(docs, model_path),
        chat.conversation_digests(chat.pack_conversations(turns, tokenizer), tokenizer),
        urls.judge_urls(docs.selectExpr("doc_id page_id", "text url"), docs.selectExpr("text url", "1.0 label")),
        secrets.scan_secrets(found, found.selectExpr("*", "1.0 label")),
    ):
        assert out.count() == 0
