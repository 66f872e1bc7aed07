"""Graph jobs against brute-force answers computed in plain Python."""

from collections import deque

import pytest
from hopwatch.operators import topology as TP
from hopwatch.sources import read_table


def route_list(spark, d):
    lines = read_table(spark, d, "topology_lines").collect()
    return sorted({r.route for r in lines if r.route})


def edge_set(routes):
    return {(p[i], p[i + 1]) for r in routes for p in [r.split("|")] for i in range(len(p) - 1)}


def bfs(adj, s):
    dist, q = {s: 0}, deque([s])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def broadcasts(df):
    """What the plan of ``df`` gathers on the driver, as text."""
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    depth = [len(x) - len(x.lstrip(" :|+-*()0123456789")) for x in lines]
    found = []
    for k, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(k + 1, len(lines)) if depth[j] <= depth[k]), len(lines))
            found.append("\n".join(lines[k:end]))
    return found


@pytest.mark.parametrize("job", [TP.failure_impact, TP.routes_through, lambda routes, ips: TP.route_addresses(routes).join(ips, "ip")])
def test_addresses_of_all_routes_are_not_gathered(spark, tmp_path, job):
    lines = [(k, f"a{k}|b|c") for k in range(50)]
    spark.createDataFrame(lines, "line_id long, route string").write.parquet(f"{tmp_path}/lines")
    spark.range(400_000).selectExpr("concat('a', id) AS ip", "uuid() AS note").write.parquet(f"{tmp_path}/ips")
    ips = spark.read.parquet(f"{tmp_path}/ips").filter("note <> ''")
    found = job(TP.distinct_routes(spark.read.parquet(f"{tmp_path}/lines")), ips)
    # What is left after the join may be small enough.
    assert not [x for x in broadcasts(found) if "Generate explode" in x and "SortMergeJoin" not in x]
