"""As-of joins and incidents compared with looking at every pair."""

import random

import pytest
from pyspark.sql import functions as F

from hopwatch.operators.incidents import incidents, overlapping_neighbours
from hopwatch.operators.ordered import latest_event


@pytest.mark.parametrize("buckets", [1, 7, 60])
def test_latest_event(spark, buckets):
    rng = random.Random(buckets)
    # "hot" has most of the rows; times are few, so that many are equal.
    keys = ["hot"] * 8 + ["a", "b", None]
    events = [(rng.choice(keys), rng.randrange(50), k, k % 3 or None) for k in range(300)]
    rows = [(k, rng.choice([*keys, "no events"]), rng.choice([*range(-3, 55), None])) for k in range(300)]
    got = latest_event(spark.createDataFrame(rows, "id int, key string, at long"),
                       spark.createDataFrame(events, "key string, at long, seq long, flag int"),
                       ["key"], "at", ["seq"], "event", buckets=buckets).collect()
    assert len(got) == len(rows)
    for r in got:
        known = [e for e in events if r.key is not None and e[0] == r.key and r.at is not None and e[1] <= r.at]
        want = max(known, key=lambda e: e[1:3])[1:] if known else None
        assert (tuple(r.event) if r.event else None) == want


def test_latest_event_by_timestamp(spark):
    at = F.timestamp_seconds("at").alias("at")
    events = spark.createDataFrame([("a", 10, 1), ("a", 10, 2), ("a", 20, 3)], "ip string, at long, seq long").select("ip", at, "seq")
    rows = spark.createDataFrame([("a", 9), ("a", 10), ("a", 19), ("a", 2000)], "ip string, at long").select("ip", at)
    got = latest_event(rows, events, ["ip"], "at", ["seq"], "event").orderBy("at").collect()
    assert [r.event.seq if r.event else None for r in got] == [None, 2, 2, 3]


@pytest.mark.parametrize("seed", range(4))
def test_incidents(spark, seed):
    rng = random.Random(seed)
    devices = [f"d{k}" for k in range(12)]
    edges = [(rng.choice(devices), rng.choice(devices)) for _ in range(16)] + [("d1", "d1")]
    seqs, episodes = rng.sample(range(3000), 200), []
    for ip in [*devices, "on no route"]:
        own = sorted(seqs.pop() for _ in range(rng.choice([2, 6, 14])))
        for start, until in zip(own[::2], own[1::2], strict=True):
            still_open = until == own[-1] and rng.random() < .5
            episodes.append((ip, start, start + rng.randrange(until - start), rng.randint(1, 9), None if still_open else until))
    beside = {(a, b) for a, b in edges} | {(b, a) for a, b in edges}
    links = {(a[1], b[1]) for a in episodes for b in episodes if a[1] > b[1] and (a[0], b[0]) in beside
             and a[0] != b[0] and (b[4] is None or b[4] > a[1])}
    first = {e[1]: e[1] for e in episodes}
    for _ in episodes:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    frame = spark.createDataFrame(episodes, "ip string, start_seq long, end_seq long, readings long, until_seq long")
    graph = spark.createDataFrame(edges, "src string, dst string")
    assert {tuple(r) for r in overlapping_neighbours(frame, graph).collect()} == links
    got = {r.first_seq: r for r in incidents(frame, graph).collect()}
    assert got.keys() == set(first.values())
    for k, r in got.items():
        members = [e for e in episodes if first[e[1]] == k]
        assert r.origin == min(members, key=lambda e: e[1])[0] and r.last_seq == max(e[2] for e in members)
        assert (r.episodes, r.devices, r.readings) == (len(members), len({e[0] for e in members}), sum(e[3] for e in members))
