"""Breadth-first reachability over an edge table, one join per level.

Recursive SQL cannot drop visited nodes, so traversal is a loop: the current
level joins the edges, nodes already visited are removed with an anti-join,
and the new level is written to the run folder.  Writing each level cuts the
lineage (a lost executor recomputes one level, not the whole walk); the write
observes its own row count, which is the stop test.  The edge table is written once, spread evenly whatever the
degree of its nodes: a small frontier is broadcast to it, and in larger joins Spark splits the edges of a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlkit.session import write_parquet


def reachable(spark: SparkSession, edges: DataFrame, seeds: DataFrame, levels_path: str,
              max_depth: int | None = None) -> DataFrame:
    """Nodes reachable from ``seeds`` along ``edges(src, dst)`` with their shortest depth.

    ``seeds`` has one column ``node``.  Returns ``(node, depth)``; the seeds
    are at depth 0.  Stops when a level is empty or at ``max_depth``.
    """
    e = write_parquet(edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct(),
                      f"{levels_path}-edges")
    level0 = seeds.select(F.col("node")).filter(F.col("node").isNotNull()).distinct()
    node_type = level0.schema["node"].dataType.simpleString()
    level0.write.mode("overwrite").parquet(f"{levels_path}/depth=0")
    depth = 0
    while max_depth is None or depth < max_depth:
        frontier = spark.read.schema(f"node {node_type}").parquet(f"{levels_path}/depth={depth}")
        visited = spark.read.schema(f"node {node_type}, depth int").parquet(levels_path).select("node")
        nxt = frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
        nxt = nxt.join(visited, "node", "left_anti")
        depth += 1
        # The write reports its own row count, so the stop test costs no extra job.
        seen = Observation(f"level_{depth}")
        nxt.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{levels_path}/depth={depth}")
        if seen.get["rows"] == 0:
            break
    return spark.read.schema(f"node {node_type}, depth int").parquet(levels_path)


def chain_shortcuts(spark: SparkSession, chain: DataFrame, path: str, max_rounds: int | None = None) -> DataFrame:
    """Weighted shortcut edges ``(src, dst, w)`` along a chain relation, by pointer jumping.

    ``chain(src, dst)`` holds one step of a chain such as next-page links.
    Sources with more than one distinct successor are left out, so the
    relation is a function and each doubling round keeps at most one edge per
    source: round ``i`` holds the step of length ``2**i`` from every node.
    Every shortcut stands for a real walk of ``w`` steps, so adding them to a
    graph never shortens a distance; it only lets a long chain be crossed in
    a logarithmic number of relaxation rounds.  Each round is written to
    ``path`` and read back.
    """
    step = chain.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    single = step.groupBy("src").agg(F.count(F.lit(1)).alias("_n"), F.first("dst").alias("dst")) \
        .filter(F.col("_n") == 1).select("src", "dst", F.lit(1).cast("long").alias("w"))
    src_type = single.schema["src"].dataType.simpleString()
    schema = f"src {src_type}, dst {src_type}, w long"
    seen = Observation("chain_steps")
    single.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{path}/round=0")
    steps = seen.get["rows"]
    # A walk longer than the number of steps repeats a node, so longer shortcuts add nothing.
    rounds = max(0, (max(steps, 1) - 1).bit_length())
    if max_rounds is not None:
        rounds = min(rounds, max_rounds)
    for i in range(1, rounds + 1):
        prev = spark.read.schema(schema).parquet(f"{path}/round={i - 1}")
        a, b = prev.alias("a"), prev.alias("b")
        nxt = a.join(b, F.col("a.dst") == F.col("b.src")).select(
            F.col("a.src").alias("src"), F.col("b.dst").alias("dst"), (F.col("a.w") + F.col("b.w")).alias("w"))
        made = Observation(f"chain_round_{i}")
        nxt.observe(made, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{path}/round={i}")
        if made.get["rows"] == 0:
            break
    return spark.read.schema(schema + ", round int").parquet(path).select("src", "dst", "w")


def shortest_depths(spark: SparkSession, edges: DataFrame, seeds: DataFrame, path: str,
                    max_depth: int | None = None) -> DataFrame:
    """Exact hop distances from ``seeds`` over weighted ``edges(src, dst, w)``, each ``w >= 1``.

    Frontier-based relaxation: each round joins the nodes whose distance
    improved in the previous round with their out-edges, keeps the least
    candidate per node and records it when it beats the best known distance.
    With unit weights this is breadth-first search; with shortcut edges a
    chain of length L is crossed in O(log L) rounds.  Every round's
    improvements are written to ``path`` and the best distances are read
    back from there, so a lost executor recomputes at most one round.
    Returns ``(node, depth)``.
    """
    e = write_parquet(edges.select("src", "dst", "w").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
                      .groupBy("src", "dst").agg(F.min("w").alias("w")), f"{path}-edges")
    level0 = seeds.select(F.col("node")).filter(F.col("node").isNotNull()).distinct()
    node_type = level0.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, depth long"
    level0.select("node", F.lit(0).cast("long").alias("depth")).write.mode("overwrite").parquet(f"{path}/round=0")
    r = 0
    while True:
        frontier = spark.read.schema(schema).parquet(f"{path}/round={r}")
        known = spark.read.schema(schema + ", round int").parquet(path).select(
            F.col("node").alias("k_node"), F.col("depth").alias("k_depth"))
        cand = frontier.join(e, frontier["node"] == e["src"]).select(
            F.col("dst").alias("node"), (F.col("depth") + F.col("w")).alias("depth"))
        if max_depth is not None:
            cand = cand.filter(F.col("depth") <= max_depth)
        cand = cand.groupBy("node").agg(F.min("depth").alias("depth"))
        # Keep a candidate only when no recorded distance of its node is as short.
        better = cand.join(known, (cand["node"] == known["k_node"]) & (known["k_depth"] <= cand["depth"]),
                           "left_anti")
        r += 1
        got = Observation(f"relax_round_{r}")
        better.observe(got, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{path}/round={r}")
        if got.get["rows"] == 0:
            break
    return spark.read.schema(schema + ", round int").parquet(path).groupBy("node").agg(
        F.min("depth").cast("int").alias("depth"))


DAMPING = 0.85
STEPS_A_JOB = 4


def influence(edges: DataFrame, path: str, error: float = 5e-4) -> DataFrame:
    """(node, score) of all nodes of distinct ``edges(src, dst)``: a node passes its score on in equal parts along its edges.

    Scores solve score = (1 - 0.85) / N + 0.85 * (received + rest / N), where ``rest`` is the score of nodes without
    out-edges, and add up to 1.  That solution is proportional to y = 1 + 0.85 * received(y), which needs no figure
    for the whole graph.  y is summed up from what each further step along the edges adds.  As steps only add, and
    the share that a step adds to any node never grows, the largest share of the last step and the shrinking total
    bound what is still missing; the loop ends when that is below ``error`` of every score.  Every few steps are
    written to ``path``, so a lost executor repeats only those.  All joins merge sorted rows: each side grows with the
    graph, and many broadcasts of one, step after step, would all pass through the driver.
    """
    edges = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    out = edges.groupBy("src").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("part"))
    parts = write_parquet(edges.join(out.hint("merge"), "src"), f"{path}-edges")
    nodes = parts.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    state, turn = write_parquet(nodes.select("node", F.lit(1.0).alias("y"), F.lit(1.0).alias("added")), f"{path}/0"), 0
    while True:
        turn, more = turn + 1, Observation()
        for _ in range(STEPS_A_JOB):
            received = parts.join(state.select(F.col("node").alias("src"), "added").hint("merge"), "src").groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("part") * F.col("added")).alias("got"))
            state = state.join(received.hint("merge"), "node", "left").select(
                "node", (F.col("y") + F.coalesce("got", F.lit(0.0))).alias("y"), F.coalesce("got", F.lit(0.0)).alias("added"))
        state = write_parquet(state.observe(more, F.max(F.col("added") / F.col("y")).alias("most"), F.sum("added").alias("total"), F.sum("y").alias("sum")), f"{path}/{turn}")
        most, total = more.get["most"] or 0.0, more.get["total"] or 0.0
        missing = 0.0
        while total * DAMPING > most > 0 and missing < error:
            missing, total = missing + most, total * DAMPING
        if missing + total * DAMPING / (1 - DAMPING) < error:
            whole = more.get["sum"] or 1.0
            return state.select("node", (F.col("y") / whole).alias("score"))
