"""Graph algorithms over edge tables with columns `src` and `dst`.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from earshot.operators.joins import fits_broadcast, join_summary
from earshot.workspace import ScratchTables, eager_checkpoint

_MAX_HOPS = 2**31 - 1
_HOPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with the ID of its connected `component`.

    Each iteration merges every node into its lowest-hashing neighbour, which shrinks even a long
    chain by a constant factor (randomised contraction, Bögeholz et al., 2020).
    """
    with ScratchTables(edges.sparkSession) as scratch:
        edges = scratch.save("edges", edges.select("src", "dst"))
        leader_mappings = []
        while not leader_mappings or not edges.isEmpty():
            seed = len(leader_mappings)
            leader = F.min(
                least(_hash_priority("src", seed), _hash_priority("dst", seed))
            )["node"].alias("leader")
            leaders = (
                _symmetrize_edges(edges).groupBy(col("src").alias("led")).agg(leader)
            )
            leaders = scratch.save(f"leaders-{seed}", leaders)
            contracted = _replace_with_leaders(
                _replace_with_leaders(edges, "src", leaders), "dst", leaders
            )
            edges = scratch.save(
                "edges", contracted.filter(col("src") != col("dst")).distinct()
            )
            leader_mappings.append(leaders)
        final_leaders = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            final_leaders = _replace_with_leaders(leaders, "leader", final_leaders)
        return eager_checkpoint(final_leaders.toDF("node", "component"))


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each `node` that can reach one.

    `sources` has a single column. Each source maps to itself, and ties go to the smallest source.
    Routes skip nodes with a single successor (pointer jumping), so a chain of n edges takes
    log n iterations.
    """
    sources = sources.toDF("node").distinct()
    null_node = lit(None).cast(sources.schema["node"].dataType)
    out_edges = edges.filter(col("src") != col("dst")).withColumnRenamed("src", "node")
    source_routes = sources.select("node", _route(null_node, lit(0), col("node"), True))
    one_hop_routes = out_edges.join(sources, "node", "left_anti").select(
        "node", _route(col("dst"), lit(1), null_node, False)
    )
    with ScratchTables(edges.sparkSession) as scratch:
        routes = scratch.save(
            "routes", _keep_shortest_routes(source_routes.union(one_hop_routes))
        )
        while all(routes.agg(F.count("via"), F.max("improved")).first()):
            routes = scratch.save(
                "routes", _keep_shortest_routes(_extend_routes(routes, null_node))
            )
        completed_routes = routes.filter(col("via").isNull())
        return eager_checkpoint(
            completed_routes.select("node", "source", col("hops").cast("int"))
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from distinct edges with a positive `weight`.

    Every node starts with rank 1 and propagates its inflow, scaled by `damping`. The score is a
    node's share of the total accumulated rank, which is equivalent to redistributing the rank of
    dangling nodes uniformly. After k hops, each score's relative error is at most k times the last
    hop's largest relative inflow, so iteration stops once that bound is within `tolerance`.
    """
    with ScratchTables(edges.sparkSession) as scratch:
        out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
        share = damping * col("weight") / col("outgoing")
        transitions = join_summary(edges, out_weights, "src").select(
            "src", "dst", share.alias("share")
        )
        transitions = scratch.save("links", transitions)
        nodes = (
            _symmetrize_edges(transitions).select(col("src").alias("node")).distinct()
        )
        ranks = scratch.save(
            "ranks", nodes.withColumns({"rank": lit(1.0), "inflow": lit(1.0)})
        )

        use_broadcast = fits_broadcast(ranks)
        for hops in count(_HOPS_PER_PASS, _HOPS_PER_PASS):
            ranks = scratch.save(
                "ranks",
                _propagate_ranks(ranks, transitions, _HOPS_PER_PASS, use_broadcast),
            )
            growth = col("inflow") / (col("rank") - col("inflow"))
            max_growth, total_rank = ranks.agg(F.max(growth), F.sum("rank")).first()
            if hops * (max_growth or 0) <= tolerance:
                return eager_checkpoint(
                    ranks.select("node", (col("rank") / total_rank).alias("score"))
                )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select("dst", "src"))


def _hash_priority(node_column: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_column).alias("lot"), col(node_column).alias("node")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmapped nodes unchanged."""
    joined = df.join(leaders.toDF(column, "successor"), column, "left")
    return joined.withColumn(column, coalesce("successor", column)).select(*df.columns)


def _route(via: Column, hops: Column, source: Column, improved: bool) -> Column:
    """Build a route struct, with `via` set if it is pending or `source` set if it is completed."""
    return struct(
        via.alias("via"),
        hops.cast("bigint").alias("hops"),
        source.alias("source"),
        lit(improved).alias("improved"),
    ).alias("route")


def _keep_shortest_routes(candidates: DataFrame) -> DataFrame:
    """Keep each node's shortest completed route and its shortest pending route per `via` node."""
    shortest = F.min(struct("route.hops", "route.source", "route.improved")).alias(
        "best"
    )
    return (
        candidates.groupBy("node", "route.via")
        .agg(shortest)
        .select("node", "via", "best.*")
    )


def _extend_routes(routes: DataFrame, null_node: Column) -> DataFrame:
    """Extend each pending route using the routes of its `via` node."""
    via, hops = col("via"), col("hops")
    route_summary = routes.groupBy("node").agg(
        F.min(when(via.isNull(), struct("hops", "source"))).alias("arrival"),
        F.min(when(via.isNotNull(), struct("hops", "via"))).alias("onward"),
        F.count("via").alias("ways_on"),
    )
    pending = join_summary(
        routes, route_summary.withColumnRenamed("node", "via"), "via"
    )
    completed_route = _route(
        null_node, hops + col("arrival.hops"), col("arrival.source"), True
    )
    shortcut_route = _route(
        col("onward.via"), hops + col("onward.hops"), null_node, False
    )
    unchanged_route = _route(via, hops, col("source"), False)
    candidates = array(
        when(col("arrival").isNotNull(), completed_route),
        when(col("ways_on") == 1, shortcut_route).when(
            col("ways_on") > 1, unchanged_route
        ),
    )
    extended = pending.select("node", explode(candidates).alias("route"))
    is_not_cycle = (col("route.hops") <= _MAX_HOPS) & ~col("route.via").eqNullSafe(
        col("node")
    )
    return (
        routes.filter(via.isNull())
        .select("node", unchanged_route)
        .union(extended.filter(is_not_cycle))
    )


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, hops: int, use_broadcast: bool
) -> DataFrame:
    """Propagate the latest inflow for `hops` steps, adding it to the rank of each node reached."""
    frontier = ranks.filter(col("inflow") > 0).select("node", "inflow")
    contributions = [ranks.select("node", "rank", lit(0.0).alias("inflow"))]
    for hop in range(1, hops + 1):
        src_inflows = frontier.withColumnRenamed("node", "src")
        frontier = (
            transitions.join(
                broadcast(src_inflows) if use_broadcast else src_inflows, "src"
            )
            .groupBy(col("dst").alias("node"))
            .agg(F.sum(col("inflow") * col("share")).alias("inflow"))
        )
        residual = col("inflow") if hop == hops else lit(0.0)
        contributions.append(
            frontier.select("node", col("inflow").alias("rank"), residual)
        )
    return (
        reduce(DataFrame.union, contributions)
        .groupBy("node")
        .agg(F.sum("rank").alias("rank"), F.sum("inflow").alias("inflow"))
    )
