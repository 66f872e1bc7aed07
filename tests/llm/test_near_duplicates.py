import random
import re

import pytest

from hopwatch.operators.components import connected_components
from hopwatch.llm.minhash_dedup import near_duplicates


def brute_force(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, one in enumerate(sets):
            for b in range(a):
                if component[a] != component[b] and one and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return sets, component


@pytest.mark.parametrize("size", [4, 5])
def test_equals_brute_force(documents, size):
    draw = random.Random(size)
    vocabulary = [f"w{k}" for k in range(500)]
    texts = [None, "", " \t ", "one two", "One  two", "É a b c", "é a b c", "one"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([20, 80, 300]))
        for edits in (0, 0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    sets, component = brute_force(texts, size, 80)
    rows = near_duplicates(documents(texts), shingle_words=size).orderBy("doc_id").collect()
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert [r["component_id"] for r in rows] == component
    assert [r["kept"] for r in rows] == [c == k for k, c in enumerate(component)]


def test_a_chain_joins_its_ends(documents):
    words = [f"w{k}" for k in range(260)]
    texts = [" ".join(words[k * 10:k * 10 + 200]) for k in range(7)]
    rows = near_duplicates(documents(texts[::-1])).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_missing_ids_repeated_rows_and_no_rows(spark, documents):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, "x y z"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()), key=str)
    assert out == sorted([(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True), (7, 7, True)], key=str)
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_long_path(spark):
    pairs = [(k + 1, k) for k in range(100)] + [(200, 201), (201, 202), (300, 300)]
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == dict.fromkeys(range(101), 0) | {200: 200, 201: 200, 202: 200}


def test_size_estimates_of_components_do_not_grow_with_the_rounds(spark):
    found = connected_components(spark.range(300).selectExpr("id AS a", "id + 1 AS b"))
    estimate = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimate < 1 << 40
