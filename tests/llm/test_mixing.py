import random

import pytest
from pyspark.sql import functions as F

from hopwatch.llm.mixing import mix_sources


def filled(sizes, weights, share, most):
    """Targets by handing out the rest again and again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        open_ones = [s for s in order if target[s] < most * sizes[s] - 1e-9]
        if not open_ones:
            break
        total, spent = sum(weight[s] for s in open_ones), 0.0
        for s in open_ones:
            more = min(left * weight[s] / total, most * sizes[s] - target[s])
            target[s] += more
            spent += more
        left -= spent
    return target


def test_targets_and_words_taken(spark):
    draw = random.Random(3)
    rows = [(k, draw.choice(["a", "b", "c", "d", None]), int(draw.lognormvariate(5, 1))) for k in range(4000)]
    rows += [(5000 + k, "e", 7) for k in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first = {r["doc_id"]: r for r in mix_sources(sized).collect()}
    assert len(first) == len(rows)
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    targets = filled(sizes, (5, 2, 1), 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in first.values():
        taken[r["source"]] += r["taken"]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert r["source_size"] == sizes[r["source"]]
        assert 0 <= r["taken"] <= 2 * r["size"]
    for source, words in taken.items():
        assert words == pytest.approx(targets[source], rel=0.02)
    again = {r["doc_id"]: r["taken"] for r in mix_sources(sized.repartition(5)).collect()}
    assert again == {k: r["taken"] for k, r in first.items()}


def test_odd_rows(spark):
    schema = "doc_id long, source string, size long, target string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, 5, "old"), (1, "a", 0, "old"), (1, "a", 0, "old"), (2, "a", 100_000, None), (3, "b", 0, None)]
    out = mix_sources(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 5
    assert all(r["copies"] == 1 for r in out if r["size"] == 0)
    assert all(isinstance(r["target"], float) for r in out)


def test_sources_of_few_documents_come_near_their_targets(spark):
    draw = random.Random(11)
    rows = [(k, f"s{k % 29:02}", draw.randint(50, 400)) for k in range(29 * 12)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")
                      .withColumn("extra", F.lit("mine")).withColumn("whole", F.lit("too")))
    assert mix.filter("extra = 'mine' AND whole = 'too'").count() == len(rows)
    for r in mix.groupBy("source", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 200 and r.most <= 2
