import random

import pytest

from hopwatch.llm import suffix_dedup
from hopwatch.llm.suffix_dedup import blind_trie_order, remove_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d, text in enumerate(data):
        for at in range(len(text) - length + 1):
            seen.setdefault(text[at:at + length], []).append((d, at))
    covered = [bytearray(len(t)) for t in data]
    for places in seen.values():
        if len(places) > 1:
            for d, at in places:
                covered[d][at:at + length] = b"\1" * length
    return [bytes(b for b, c in zip(t, mask, strict=True) if not c) for t, mask in zip(data, covered, strict=True)]


def corpus(seed):
    draw = random.Random(seed)

    def noise(n):
        return "".join(draw.choices("abcdé \n", k=n))
    shared = [noise(draw.randrange(60, 400)) for _ in range(8)]
    texts = [None, "", "ab" * 300, "z" * 500, noise(90)]
    for _ in range(60):
        parts = [draw.choice(shared)[draw.randrange(40):] if draw.random() < .6 else noise(draw.randrange(150))
                 for _ in range(draw.randrange(1, 7))]
        texts.append("".join(parts))
    return texts + texts[20:24]


@pytest.mark.parametrize(("seed", "together", "steps"), [(1, 50_000, 200), (2, 50_000, 1), (3, 3, 200)])
def test_equals_brute_force(documents, monkeypatch, seed, together, steps):
    monkeypatch.setattr(suffix_dedup, "MOST_TOGETHER", together)
    monkeypatch.setattr(suffix_dedup, "MOST_STEPS", steps)
    texts = corpus(seed)
    rows = remove_repeats(documents(texts), length=100).orderBy("doc_id").collect()
    expected = brute_force(texts, 100)
    assert [bytes(r["kept"]) for r in rows] == expected
    for row, text, left in zip(rows, texts, expected, strict=True):
        spans = [(s["start"], s["end"]) for s in row["removed"]]
        assert sum(b - a for a, b in spans) == len((text or "").encode()) - len(left)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_trie_sorts():
    draw = random.Random(4)
    strings = list({bytes(draw.choices(b"ab", k=30)) for _ in range(500)})
    assert [strings[k] for k in blind_trie_order(strings)] == sorted(strings)


def test_repeated_rows_and_no_rows(spark, documents):
    docs = spark.createDataFrame([(None, "q" * 10 + "r" * 90), (None, "q" * 10 + "r" * 90)], "doc_id long, text string")
    assert [bytes(r["kept"]) for r in remove_repeats(docs, length=100).collect()] == [b"", b""]
    assert remove_repeats(documents([])).count() == 0


def test_fetched_bytes_are_written_without_a_shuffle(documents, monkeypatch):
    plans, write = {}, suffix_dedup.staged

    def recorded(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)
    monkeypatch.setattr(suffix_dedup, "staged", recorded)
    remove_repeats(documents(corpus(5)), length=100)
    after_fetching = plans["surrounding-bytes"].split("MapInArrow")[0]
    assert "Exchange" not in after_fetching and "Join" not in after_fetching
