"""Removal of repeated passages against a count of all runs, on small made-up texts."""

import random

import pytest

from tessera.llm.repeats import maximal_repeats, without_repeats


def covered(texts, length):
    """Bytes of each text that lie in a run which starts at another place too."""
    places = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((i, at))
    out = [set() for _ in texts]
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            out[i].update(range(at, at + length))
    return out


def made_up():
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(("ash", "beech", "élm", "oak", "yew")) + str(rng.randrange(99)) for _ in range(n))
    passages = [prose(60) for _ in range(6)]
    texts = [None, "", "short", "a" * 3000, "ab" * 900, "xyz " * 700, passages[0] + passages[0], prose(400)]
    for _ in range(60):
        words = rng.choice(passages).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
        texts.append(prose(rng.randrange(40)) + " ".join(words[rng.randrange(20) :]) + prose(rng.randrange(40)))
    return texts + texts[20:25]


@pytest.mark.parametrize("sorted_segments", [256, 3])
def test_removed_bytes_are_those_of_all_runs(spark, sorted_segments):
    texts = made_up()
    rows = [(i if i else None, t, "x", "y", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, anchor string, start int")
    want = covered([(t or "").encode() for t in texts], 200)
    assert sum(map(len, want)) > 20_000
    got = without_repeats(docs, length=200, sorted_segments=sorted_segments).collect()
    assert len(got) == len(texts)
    for row in got:
        data = (texts[row.doc_id or 0] or "").encode()
        gone = want[row.doc_id or 0]
        spans = [(s["from"], s["to"]) for s in row._repeats.removed]
        assert {i for a, b in spans for i in range(a, b)} == gone
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:], strict=False))
        assert row._repeats.n_bytes == len(data) and row._repeats.kept == bytes(c for i, c in enumerate(data) if i not in gone)


def test_long_texts_are_cut_without_a_trace(spark, monkeypatch):
    """Parts of a text overlap, which must not look like a repeat."""
    from tessera.llm import repeats

    monkeypatch.setattr(repeats, "TOGETHER", 1000)
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh") for _ in range(5000))
    rows = repeats.segments([text.encode(), b"", text[2000:3500].encode()], 200)
    assert rows["places"].sum() == 4801 + 1301
    found = repeats._segmented(200)  # the map function that Spark calls with the batches of a partition
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "version": [1, 2], "text": [text, text[2000:3500]]})
    segments = next(found(iter([batch]))).to_pylist()
    assert len({(s["id"], s["start"]) for s in segments}) == len(segments)
    own = [s for s in segments if s["id"] == 1]
    members = [(s["lead"], text[s["start"] : s["start"] + s["places"] + 199].encode()) for s in own]
    by_anchor = {}
    for s, member in zip(own, members, strict=True):
        by_anchor.setdefault(s["anchor"], []).append(member)
    assert not [r for group in by_anchor.values() for r in maximal_repeats(group, 200)]


def test_a_repeat_has_all_of_its_occurrences():
    core = "0123456789" * 3
    members = [(4, f"ab{x}{y}{core}{z}".encode()) for x, y, z in (("c", "d", "same"), ("c", "d", "samt"), ("q", "d", "xyz"), ("c", "d", "same"))]
    found = [sorted(r) for r in maximal_repeats(members, 32)]
    # The first and last are equal; with the second they share three letters more than all four do.
    assert [(0, 0, 38), (3, 0, 38)] in found and [(0, 0, 37), (1, 0, 37), (3, 0, 37)] in found
    assert all(len(r) < 4 for r in found)


def test_rows_with_equal_ids_and_an_empty_table(spark):
    rng = random.Random(2)
    one, other = (" ".join(str(rng.random()) for _ in range(40)) for _ in range(2))
    docs = spark.createDataFrame([(1, one), (1, other), (2, other), (3, one[:300])], "doc_id long, text string")
    kept = sorted((r.doc_id, len(r._repeats.kept)) for r in without_repeats(docs).collect())
    assert kept == [(1, 0), (1, len(one)), (2, 0), (3, 300)]
    assert without_repeats(docs.limit(0)).count() == 0
