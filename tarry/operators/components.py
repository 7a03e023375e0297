"""Distributed connected components for graphs of any size."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from tarry.functions.columns import ColumnOrName, make_struct, explode_structs
from tarry.sources.folders import materialize


def contraction_rank(node: ColumnOrName, step: int = 0) -> Column:
    """Return the deterministic pseudo-random rank used to choose parent nodes in a contraction step."""
    return make_struct(hash=xxhash64(node, lit(step)), node=node)


def _follow(
    df: DataFrame, column: str, parents: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = df.join(
        parents.withColumnRenamed("node", column), [*group_keys, column], "left"
    )
    return joined.withColumn(column, coalesce("parent", column)).drop("parent")


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``, identified by a member node.

    Components are computed separately for each value of ``group_keys``. In each step, every node merges into the
    lowest-ranked node among itself and its neighbours (randomised contraction; Bögeholz, Brand and Todor,
    2020). The graph shrinks by a constant factor per step, so a long chain takes O(log n)
    steps and a clique takes one.
    """
    labels = None
    for step in count():
        directed_edges = edges.select(
            *group_keys,
            explode_structs(
                make_struct(node="a", other="b"), make_struct(node="b", other="a")
            )
        )
        min_rank = F.min(
            least(contraction_rank("node", step), contraction_rank("other", step))
        )
        parents = materialize(
            directed_edges.groupBy(*group_keys, "node").agg(
                min_rank["node"].alias("parent")
            )
        )
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            labels = _follow(labels, "component", parents, group_keys)

        contracted = _follow(
            _follow(edges, "a", parents, group_keys), "b", parents, group_keys
        ).where(col("a") != col("b"))
        edges = contracted.select(
            *group_keys, least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(edges.distinct())
        if edges.isEmpty():
            return labels
