"""Searches for alternatives, compared with searches that remove addresses one by one."""

import random
from collections import deque

import pytest
from hopwatch.operators import paths as P
from hopwatch.operators.components import connected_components


def random_routes(spark, seed, nodes=14, routes=12, length=6):
    rng = random.Random(seed)
    rows = []
    for k in range(routes):
        start = ["r"] if rng.random() < .7 else []
        rows.append((str(k), start + [f"n{rng.randrange(nodes)}" for _ in range(rng.randint(1, length))]))
    rows.append(("alone", ["n1"]))
    return rows, spark.createDataFrame(rows, "route_id string, path array<string>")


def edges_of(rows):
    return {(a, b) for _, path in rows for a, b in zip(path, path[1:], strict=False) if a != b}


def ways(edges, start, without=()):
    """Number of edges from ``start`` to everything it reaches."""
    found, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for a, b in edges:
            if a == at and b not in found and b not in without:
                found[b] = found[at] + 1
                queue.append(b)
    return found


@pytest.mark.parametrize("seed", range(5))
def test_single_points_of_failure(spark, seed):
    rows, frame = random_routes(spark, seed, nodes=18, routes=10)
    edges = edges_of(rows)
    reached = set(ways(edges, "r")) - {"r"}
    lost = {x: reached - set(ways(edges, "r", {x})) - {x} for x in reached}
    got = {r.ip: r for r in P.single_points_of_failure(frame, "r").collect()}
    assert got.keys() == reached
    for ip, r in got.items():
        assert r.dependents == len(lost[ip])
        on_all = [x for x in reached if ip in lost[x]]
        # The nearest one has all the others above it.
        nearest = max(on_all, key=lambda x: sum(x in lost[y] for y in on_all), default="r")
        assert r.depends_on == nearest


def test_a_chain_a_loop_and_an_unknown_root(spark):
    frame = spark.createDataFrame([("1", ["r", "a", "b", "c", "d"]), ("2", ["c", "a"]), ("3", ["r", "x", "d"])],
                                  "route_id string, path array<string>")
    got = {tuple(r) for r in P.single_points_of_failure(frame, "r").collect()}
    assert got == {("a", "r", 2), ("b", "a", 1), ("c", "b", 0), ("d", "r", 0), ("x", "r", 0)}
    assert P.single_points_of_failure(frame, "elsewhere").count() == 0
    assert P.single_points_of_failure(frame.limit(0), "r").count() == 0


def test_ways_are_read_without_repeating_the_search(spark, capsys):
    steps = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "src string, dst string")
    pairs = spark.createDataFrame([("a", "d"), ("a", "b"), ("d", "a"), ("c", "c")], "before_ip string, after_ip string")
    found = P.shortest_ways(steps, pairs)
    assert {(r.before_ip, r.after_ip): "".join(r.bypass) for r in found.collect()} == {
        ("a", "d"): "abcd", ("a", "b"): "ab", ("c", "c"): "c"}
    found.explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("seed", range(4))
def test_bypasses(spark, seed):
    rows, frame = random_routes(spark, seed, nodes=12, routes=14, length=8)
    failing = {"n1", "n2", "n5", "n7", "gone"}
    want = {}
    for k, path in rows:
        for i in range(1, len(path)):
            if path[i] in failing and path[i - 1] not in failing:
                end = next((j for j in range(i, len(path)) if path[j] not in failing), None)
                if end:
                    want.setdefault((path[i - 1], path[end]), set()).add(k)
    edges = {e for e in edges_of(rows) if not failing & set(e)}
    got = P.route_bypasses(frame, spark.createDataFrame([(x,) for x in failing], "ip string")).collect()
    assert {(r.before_ip, r.after_ip): r.routes for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        shortest = ways(edges, r.before_ip).get(r.after_ip)
        assert r.bypass_hops == shortest
        if shortest is None:
            assert r.bypass is None
        else:
            assert (r.bypass[0], r.bypass[-1], len(r.bypass)) == (r.before_ip, r.after_ip, shortest + 1)
            assert set(zip(r.bypass, r.bypass[1:], strict=False)) <= edges


@pytest.mark.parametrize("seed", range(3))
def test_repair_gain(spark, seed):
    rows, frame = random_routes(spark, seed, nodes=16, routes=12)
    failing = {"n0", "n3", "n4", "n9", "gone"}
    edges = edges_of(rows)
    now = set(ways(edges, "r", failing))
    want = {x: len(set(ways(edges, "r", failing - {x})) - now) for x in failing}
    rows = [(x,) for x in [*failing, "r"]]
    assert {r.ip: r.restored for r in P.repair_gain(frame, spark.createDataFrame(rows, "ip string"), "r").collect()} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 300)] + [(7, k) for k in range(500, 700)] + [(9, 9), (3, 2), (2, 3)]
    random.Random(2).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {**dict.fromkeys(range(100, 301), 100), **dict.fromkeys([7, *range(500, 700)], 7), 2: 2, 3: 2}
