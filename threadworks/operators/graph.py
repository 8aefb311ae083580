"""The reply graph between authors: connected communities and influence (PageRank).

Both are iterative DataFrame algorithms. Each round is a join of the edge list with the
current per-node values and a grouped aggregate; per-round state is checkpointed into
the shared checkpoint folder, so lineage never grows with the number of rounds and a
lost executor only repeats one round. Only a single convergence scalar per round
reaches the driver.

A hub author (a bot replying to everyone) is a hot key in these joins. The edge side
is aggregated per node before it meets the node values, and AQE's skew-join handling
splits whatever hot partition remains.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadworks.session import AlternatingState, cut_lineage


def _nodes(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.col("from_author_id").alias("v"))
        .unionByName(pairs.select(F.col("to_author_id").alias("v")))
        .distinct()
    )


def connected_components(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component of every author: the smallest author id in it, and its size.

    Min-label propagation with shortcutting: each round a node takes the smallest label
    among itself and its neighbours, then jumps to its label's label. Shortcutting makes
    labels travel along long paths in about logarithmically many rounds.
    """
    edges = pairs.where(F.col("from_author_id") != F.col("to_author_id")).select(
        F.col("from_author_id").alias("a"), F.col("to_author_id").alias("b")
    )
    und = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = und.persist(StorageLevel.MEMORY_AND_DISK)
    rounds = AlternatingState(pairs.sparkSession, "components")
    labels = rounds.store(_nodes(pairs).select("v", F.col("v").alias("label")))
    for _ in range(max_rounds):
        from_neighbours = (
            und.join(labels.select(F.col("v").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy(F.col("a").alias("v"))
            .agg(F.min("nl").alias("nl"))
        )
        proposed = labels.join(from_neighbours, "v", "left").select(
            "v", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = proposed.join(
            proposed.select(F.col("v").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("v", F.least("label", F.coalesce("ll", "label")).alias("label"))
        new_labels = rounds.store(jumped)
        changed = (
            new_labels.join(labels.select("v", F.col("label").alias("old")), "v")
            .where(F.col("label") != F.col("old"))
            .count()
        )
        labels = new_labels
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    und.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("author_id"), F.col("label").alias("component_id"), "component_size"
    )


def pagerank(pairs: DataFrame, damping: float = 0.85, rel_error: float = 1e-5, block: int = 5, max_rounds: int = 1000) -> DataFrame:
    """PageRank of every author over reply edges weighted by reply counts.

    ``r(v) = (1-d)/N + d * (sum over u->v of r(u) * w(u,v) / out(u) + D/N)`` where ``D`` is
    the rank held by nodes without outgoing edges. With uniform teleport and uniform
    redistribution of dangling rank, ``r`` is the normalised solution of
    ``x = d * P^T x + (1-d)/N`` (dangling rows of ``P`` left empty), so the iteration needs
    no global sum per round: ``block`` rounds are chained lazily, stored once, and checked
    once. After each block all values are scaled to the total that the fixed point asks for. Iteration stops when the last round's total change guarantees every rank within
    ``rel_error`` of the fixed point (relative), and ranks are normalised to sum 1.
    """
    nodes = _nodes(pairs)
    edges = pairs.where(F.col("from_author_id") != F.col("to_author_id")).select(
        F.col("from_author_id").alias("u"), F.col("to_author_id").alias("v"), F.col("replies").cast("double").alias("w")
    )
    out_w = edges.groupBy("u").agg(F.sum("w").alias("out"))
    trans = cut_lineage(edges.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p")))
    base = cut_lineage(nodes)
    n = base.count()
    if n == 0:
        return base.select(F.col("v").alias("author_id"), F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n
    # Every x(v) >= (1-d)/N, and the L1 distance to the fixed point is at most
    # delta * d / (1 - d); this bound keeps each value within rel_error of its limit.
    tol = rel_error * teleport * (1.0 - damping) / damping
    x = base.select("v", F.lit(1.0 / n).alias("x"))
    blocks = AlternatingState(pairs.sparkSession, "pagerank")
    rounds = 0
    while rounds < max_rounds:
        # Each round reads the previous one once (through the edge join) and joins onto
        # the fixed node list, so a block's plan grows linearly with its rounds.
        cur = prev = x
        for _ in range(block):
            prev = cur
            incoming = (
                trans.join(cur.select(F.col("v").alias("u"), "x"), "u")
                .groupBy("v")
                .agg(F.sum(F.col("x") * F.col("p")).alias("inc"))
            )
            cur = base.join(incoming, "v", "left").select(
                "v", (F.lit(teleport) + damping * F.coalesce("inc", F.lit(0.0))).alias("x")
            )
        rounds += block
        stored = blocks.store(cur.join(prev.select("v", F.col("x").alias("old")), "v"))
        delta, last, before = stored.agg(F.sum(F.abs(F.col("x") - F.col("old"))), F.sum("x"), F.sum("old")).first()
        x = stored.select("v", "x")
        if delta is None or delta < tol:
            break
        # The total converges slowest, by the damping factor a round. One more round from ``old`` times
        # this scale would leave it as it is, so the next block starts there.
        scale = (1.0 - damping) / (before - last + 1.0 - damping)
        x = x.select("v", (scale * (F.col("x") - F.lit(teleport)) + F.lit(teleport)).alias("x"))
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("v").alias("author_id"), (F.col("x") / F.lit(total)).alias("rank"))
