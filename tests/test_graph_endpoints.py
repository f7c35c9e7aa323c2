"""Traversal against a brute-force walk; endpoint order, ranks and picks on made-up rows."""

import datetime as dt
import random
from collections import deque

from pyspark.sql import functions as F

from crawlkit.operators import endpoints as E
from crawlkit.operators.graph import chain_shortcuts, reachable, shortest_depths


def test_reachable_matches_bfs_on_a_cyclic_graph(spark, scratch):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(80)] + [("n0", "n0"), ("n1", "n0")]
    got = {r.node: r.depth for r in reachable(
        spark, spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame([("n0",)], "node string"), f"{scratch}/levels").collect()}
    want, todo = {"n0": 0}, deque(["n0"])
    while todo:
        a = todo.popleft()
        for s, d in edges:
            if s == a and d not in want:
                want[d] = want[a] + 1
                todo.append(d)
    assert got == want


def test_depths_with_a_node_that_holds_most_edges(spark, scratch):
    edges = [("start", "hub"), *(("hub", f"n{i}") for i in range(3000)), *((f"n{i}", "hub") for i in range(3000)), ("n7", "end")]
    table = spark.createDataFrame(edges, "src string, dst string")
    seeds = spark.createDataFrame([("start",)], "node string")
    want = {"start": 0, "hub": 1, "end": 3} | {f"n{i}": 2 for i in range(3000)}
    assert {r.node: r.depth for r in reachable(spark, table, seeds, f"{scratch}/levels").collect()} == want
    weighted = table.withColumn("w", F.lit(1))
    assert {r.node: r.depth for r in shortest_depths(spark, weighted, seeds, f"{scratch}/rounds").collect()} == want


def _bfs(edges, start):
    want, todo = {start: 0}, deque([start])
    while todo:
        a = todo.popleft()
        for s, d in edges:
            if s == a and d not in want:
                want[d] = want[a] + 1
                todo.append(d)
    return want


def test_chain_shortcuts_keep_breadth_first_depths(spark, scratch):
    # A made-up graph: a 70-page chain with a cycle at its end, a branching step,
    # random side links and a link that jumps into the middle of the chain.
    rng = random.Random(5)
    chain = [(f"p{i}", f"p{i + 1}") for i in range(70)] + [("p70", "p60"), ("p3", "q0"), ("p3", "q1")]
    side = [(f"p{rng.randrange(71)}", f"x{rng.randrange(30)}") for _ in range(60)]
    side += [(f"x{rng.randrange(30)}", f"x{rng.randrange(30)}") for _ in range(40)] + [("x5", "p40")]
    edges = chain + side
    e = spark.createDataFrame(edges, "src string, dst string")
    steps = spark.createDataFrame(chain, "src string, dst string")
    cuts = chain_shortcuts(spark, steps, f"{scratch}/cuts")
    assert cuts.filter("w > 1").count() > 0
    weighted = e.select("src", "dst", F.lit(1).alias("w")).unionByName(cuts)
    seeds = spark.createDataFrame([("p0",)], "node string")
    got = {r.node: r.depth for r in shortest_depths(spark, weighted, seeds, f"{scratch}/rounds").collect()}
    assert got == _bfs(edges, "p0")
    capped = {r.node: r.depth for r in shortest_depths(spark, weighted, seeds, f"{scratch}/capped", 9).collect()}
    assert capped == {k: v for k, v in _bfs(edges, "p0").items() if v <= 9}


ROWS = [("10.0.0.2", "80", "HTTP", 0.5), ("10.0.0.1", "80", "HTTP", 0.5), ("10.0.0.3", None, "HTTPS", None),
        ("10.0.0.4", "81", None, 0.1), ("10.0.0.1", "80", "HTTP", 0.5)]
DDL = "ip string, port string, proxy_type string, speed double"


def test_global_rank_matches_sorted_order(spark, scratch):
    big = spark.createDataFrame(ROWS * 50, DDL).repartition(7)
    ranked = E.global_rank(big, E.latency_order(), f"{scratch}/r").orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 251))
    keys = [(r.speed is not None, r.speed or 0.0, r.ip, r.port or "") for r in ranked]
    assert keys == sorted(keys)


def test_top_k_pick_and_sample(spark):
    df = spark.createDataFrame(ROWS, DDL)
    top = E.top_k(df, 3, E.latency_order()).orderBy("rank").collect()
    assert [(r.ip, r.rank) for r in top] == [("10.0.0.3", 1), ("10.0.0.4", 2), ("10.0.0.1", 3)]
    picked = E.pick_from_top_k(df, seed=11).collect()
    cands = {f"http://{r.ip}:{r.port}" for r in E.top_k(df, 10, E.latency_order()).collect() if r.port}
    assert len(picked) == 1 and picked[0].proxy in cands | {None}
    assert E.pick_from_top_k(df.limit(0), seed=1).count() == 0
    ided = df.withColumn("rid", F.monotonically_increasing_id())
    s1 = E.sample_rows(ided, 2, 9, ["rid"]).collect()
    assert s1 == E.sample_rows(ided, 2, 9, ["rid"]).collect() and len(s1) == 2


def test_health_summary_and_filter(spark):
    t = dt.datetime(2024, 1, 1)
    checks = spark.createDataFrame(
        [(1, "10.0.0.1", "80", 300, t), (2, "10.0.0.1", "80", None, t + dt.timedelta(hours=1)),
         (3, " 10.0.0.2", "80", 200, t), (4, "10.0.0.3", None, 200, t)],
        "check_id long, ip string, port string, status int, checked_at timestamp")
    s = {(r.ip, r.port): (r.checks, r.healthy, r.last_status) for r in E.endpoint_health_summary(checks).collect()}
    assert s[("10.0.0.1", "80")] == (2, 1, None) and s[("10.0.0.3", None)] == (1, 1, 200)
    kept = E.filter_healthy_endpoints(spark.createDataFrame(ROWS, DDL), checks).collect()
    assert sorted(r.ip for r in kept) == ["10.0.0.1", "10.0.0.1"]
    assert E.delete_by_key(spark.createDataFrame(ROWS, DDL), "10.0.0.1").count() == 3


def test_reachable_users_equal_a_walk_over_the_sql_edges(spark, sf001):
    import duckdb

    from crawlkit.plans import crawl

    con = duckdb.connect()
    con.execute(f"CREATE VIEW captures AS SELECT * FROM read_parquet('{sf001}/captures.parquet')")
    edges = con.sql(crawl.FOLLOW_EDGES_SQL).fetchall()
    both = edges + [(b, a) for a, b in edges]
    adj = {}
    for a, b in both:
        adj.setdefault(a, set()).add(b)
    want, todo = {crawl.DEFAULT_USER: 0}, deque([crawl.DEFAULT_USER])
    while todo:
        a = todo.popleft()
        for b in sorted(adj.get(a, ())):
            if b not in want:
                want[b] = want[a] + 1
                todo.append(b)
    got = {r.url_token: r.hops for r in crawl.reachable_users(spark, sf001).collect()}
    assert len(want) > 10
    assert got == want
