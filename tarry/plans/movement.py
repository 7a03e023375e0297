"""Visitor movement analysis: journeys, zone transitions and flow graphs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
)

from tarry.operators import baskets, journeys, networks
from tarry.operators.companions import (
    DEFAULT_COMPANION_RULES,
    CompanionRules,
    find_companion_groups,
)
from tarry.operators.journeys import LEG, ROUTE
from tarry.operators.quantiles import histogram, quantile
from tarry.operators.visits import filter_valid_visits
from tarry.sources.folders import materialize
from tarry.sources.inputs import scan_table


def device_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each device's daily route through the park, with its total time spent in zones."""
    return journeys.summarize_journeys(
        journeys.order_journeys(scan_table(spark, data_dir, "visits"))
    )


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition count, share of outgoing transitions and mean gap for each pair of zones."""
    transitions = journeys.compute_transition_gaps(
        journeys.order_journeys(scan_table(spark, data_dir, "visits"))
    )
    flows = transitions.groupBy(LEG).agg(
        count("*").alias("move_count"),
        avg(greatest("gap_seconds", lit(0))).alias("avg_gap_seconds"),
    )
    share = col("move_count") / F.sum("move_count").over(
        Window.partitionBy("from_zone_id")
    )
    return flows.select(*LEG, "move_count", share.alias("share"), "avg_gap_seconds")


def top_routes(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Return the top three-zone sequences, ranked by the number of journeys that contain them."""
    routes = journeys.count_routes(
        journeys.order_journeys(scan_table(spark, data_dir, "visits"))
    )
    sort_keys = [desc("journey_count"), *ROUTE]
    rank = row_number().over(Window.orderBy(sort_keys)).alias("route_rank")
    return routes.orderBy(sort_keys).limit(top).select(rank, *ROUTE, "journey_count")


def zone_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift for each pair of zones visited in the same journey."""
    return baskets.compute_zone_lift(
        baskets.build_zone_baskets(scan_table(spark, data_dir, "visits"))
    )


def frequent_zone_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.02
) -> DataFrame:
    """Find frequent itemsets of zones across journeys, as candidates for signposted tours."""
    return baskets.find_frequent_itemsets(
        baskets.build_zone_baskets(scan_table(spark, data_dir, "visits")), min_support
    )


def visitor_groups(
    spark: SparkSession, data_dir: str, rules: CompanionRules = DEFAULT_COMPANION_RULES
) -> DataFrame:
    """Group devices that move together, so a household or school class can be counted as one party."""
    return find_companion_groups(scan_table(spark, data_dir, "visits"), rules)


def _build_flow_graph(visits: DataFrame) -> DataFrame:
    return materialize(
        journeys.count_transitions(journeys.order_journeys(visits)).toDF(
            "source", "target", "weight"
        )
    )


def zone_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score zones with PageRank over the flow graph, weighted by transition count."""
    visits = scan_table(spark, data_dir, "visits")
    edges = _build_flow_graph(visits)
    scores = networks.page_rank(
        filter_valid_visits(visits).select(col("zone_id").alias("node")).distinct(),
        edges,
        damping,
    )
    for endpoint_col, degree_col in (("target", "moves_in"), ("source", "moves_out")):
        degrees = edges.groupBy(col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(degree_col)
        )
        scores = scores.join(degrees, "node", "left").fillna(0, degree_col)
    return scores.select(col("node").alias("zone_id"), "moves_in", "moves_out", "score")


def shortest_walk_times(
    spark: SparkSession, data_dir: str, min_moves: int = 3
) -> DataFrame:
    """Compute all-pairs shortest walk times between zones, using median transition times as edge weights."""
    transitions = journeys.compute_transition_gaps(
        journeys.order_journeys(scan_table(spark, data_dir, "visits"))
    )
    gaps = histogram(
        transitions.where(col("gap_seconds") > 0), LEG, "gap_seconds"
    ).where(col("total") >= min_moves)
    edges = materialize(
        gaps.groupBy(LEG).agg(quantile("gap_seconds", 50).alias("direct_seconds"))
    )
    shortest_paths = networks.shortest_paths(edges.toDF("source", "target", "weight"))
    return shortest_paths.toDF(*LEG, "walk_seconds").join(edges, LEG, "left")


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into areas using community detection on the flow graph."""
    edges = _build_flow_graph(scan_table(spark, data_dir, "visits"))
    communities = materialize(networks.detect_communities(edges))
    endpoints = edges.select(explode(array("source", "target")).alias("node"), "weight")
    degrees = endpoints.groupBy("node").agg(F.sum("weight").alias("move_count"))
    community_window = Window.partitionBy("community")
    return communities.join(degrees, "node").select(
        col("node").alias("zone_id"),
        "move_count",
        F.min("node").over(community_window).alias("area_id"),
        count("*").over(community_window).alias("area_size"),
        networks.modularity(edges, communities).scalar().alias("modularity"),
    )
