"""PageRank, shortest paths and community detection on edges with ``source``, ``target`` and ``weight`` columns.

All algorithms use iterative joins and aggregations, regardless of graph size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from tarry.functions.columns import make_struct, explode_structs
from tarry.sources.folders import materialize

_EDGE_COLUMNS = ["source", "target"]
# Number of power iterations combined into one query plan between convergence checks.
_STEPS_PER_ROUND = 8


def get_edge_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that has at least one edge."""
    return edges.select(explode(array(*_EDGE_COLUMNS)).alias("node")).distinct()


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from ``node`` to ``target``, both single-element id arrays.

    Teleportation goes through a virtual hub (the empty array) to avoid a transition for every pair of nodes.
    The hub has a self-loop with probability 0.5, which keeps the random walk aperiodic.
    """
    hub = array().cast("array<bigint>")
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("leaving")
    )
    node_key = array("node")
    edge_transitions = edges.withColumnRenamed("source", "node").join(
        out_weights, "node"
    )
    edge_transitions = edge_transitions.select(
        node_key, array("target"), damping * col("weight") / col("leaving")
    )
    teleport_transitions = nodes.join(out_weights, "node", "left").select(
        explode_structs(
            make_struct(
                node=node_key,
                target=hub,
                chance=when(col("leaving").isNull(), 1.0).otherwise(1 - damping),
            ),
            make_struct(node=hub, target=node_key, chance=lit(0.5 / node_count)),
            make_struct(node=hub, target=hub, chance=lit(0.5 / node_count)),
        )
    )
    return teleport_transitions.union(edge_transitions)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Dangling nodes teleport uniformly to all nodes.

    Power iteration stops when the L1 change in ranks over one round is at most ``tolerance``.
    """
    transitions = materialize(
        _build_transition_matrix(materialize(nodes), edges, damping)
    )
    ranks = transitions.where(size("node") == 0).select(
        col("target").alias("node"), col("chance").alias("share")
    )
    residual = 1.0
    while residual > tolerance:
        previous_ranks = ranks
        for _ in range(_STEPS_PER_ROUND):
            contributions = ranks.join(transitions, "node").groupBy(
                col("target").alias("node")
            )
            ranks = contributions.agg(
                F.sum(col("share") * col("chance")).alias("share")
            )
        ranks = materialize(ranks)
        deltas = (
            ranks.union(previous_ranks.withColumn("share", -col("share")))
            .groupBy("node")
            .sum("share")
        )
        residual = deltas.agg(F.sum(F.abs("sum(share)"))).first()[0] or 0.0
    scores = ranks.select(explode("node").alias("node"), "share")
    return scores.select(
        "node", (col("share") / scores.agg(F.sum("share")).scalar()).alias("score")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the shortest ``distance`` from each ``source`` to every other reachable ``target``. Weights must be positive."""
    next_hops = edges.select(col("source").alias("via"), "target", "weight")
    paths = edges.select(
        *_EDGE_COLUMNS,
        col("weight").cast("double").alias("distance"),
        lit(True).alias("improved"),
    )
    while not paths.where("improved").isEmpty():
        extended = (
            paths.where("improved")
            .withColumnRenamed("target", "via")
            .join(next_hops, "via")
        )
        without_self_loops = extended.where(col("source") != col("target"))
        candidates = without_self_loops.select(
            *_EDGE_COLUMNS, col("distance") + col("weight"), "improved"
        )
        combined = paths.withColumn("improved", lit(False)).union(candidates)
        shortest = combined.groupBy(_EDGE_COLUMNS).agg(
            F.min(struct("distance", "improved")).alias("best")
        )
        paths = materialize(shortest.select(*_EDGE_COLUMNS, "best.*"))
    return paths.drop("improved")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, treating the graph as undirected.

    Communities are merged greedily until no merge increases modularity (Clauset, Newman and Moore, 2004).
    Each iteration merges all mutual best-match pairs at once.
    """
    community_edges = materialize(_to_undirected_edges(edges))
    total_weight = community_edges.agg(F.sum("weight")).first()[0]
    membership = get_edge_nodes(community_edges).withColumn("community", col("node"))
    while not (
        merges := materialize(_find_mutual_best_merges(community_edges, total_weight))
    ).isEmpty():
        membership = materialize(_apply_merges(membership, "community", merges))
        merged = _apply_merges(
            _apply_merges(community_edges, "source", merges), "target", merges
        )
        community_edges = materialize(
            merged.groupBy(_EDGE_COLUMNS).agg(F.sum("weight").alias("weight"))
        )
    return membership


def modularity(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return a single row with the weighted ``modularity`` of the communities in ``membership``."""
    labels = membership.select(
        col("node").alias("merged"), col("community").alias("into")
    )
    community_edges = _apply_merges(
        _apply_merges(_to_undirected_edges(edges), "source", labels), "target", labels
    )
    internal_weight = when(col("source") == col("target"), col("weight")).otherwise(0.0)
    communities = community_edges.groupBy("source").agg(
        F.sum(internal_weight).alias("inside"), F.sum("weight").alias("degree")
    )
    expected_weight = F.sum(col("degree") ** 2) / F.sum("degree")
    return communities.agg(
        ((F.sum("inside") - expected_weight) / F.sum("degree")).alias("modularity")
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Emit every edge in both directions, summing the weights of reciprocal edges."""
    bidirectional = edges.select(
        "weight",
        explode_structs(
            struct(*_EDGE_COLUMNS), make_struct(source="target", target="source")
        ),
    )
    return bidirectional.groupBy(_EDGE_COLUMNS).agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Relabel ``column`` using the ``merged`` to ``into`` mapping in ``merges``. Unmatched values are unchanged."""
    joined = df.join(merges.withColumnRenamed("merged", column), column, "left")
    return joined.withColumn(column, coalesce("into", column)).select(df.columns)


def _find_mutual_best_merges(edges: DataFrame, total_weight: float) -> DataFrame:
    """Return community pairs (``merged``, ``into``) that are each other's best match by modularity gain."""
    degrees = edges.groupBy("source").agg(F.sum("weight").alias("degree"))
    loss = col("degree") * col("target_degree") - col("weight") * total_weight
    with_degrees = edges.join(degrees, "source").join(
        degrees.toDF("target", "target_degree"), "target"
    )
    candidates = with_degrees.where((loss < 0) & (col("source") != col("target")))
    best_merge = F.min(
        make_struct(
            loss=loss, into=least(*_EDGE_COLUMNS), merged=greatest(*_EDGE_COLUMNS)
        )
    ).alias("choice")
    proposal_counts = (
        candidates.groupBy("source")
        .agg(best_merge)
        .groupBy("choice.merged", "choice.into")
        .count()
    )
    return proposal_counts.where(col("count") == 2).drop("count")
