"""Connected components of a graph whose nodes are connected by shared links.

Uses iterative graph contraction, following Łącki, Mirrokni and Włodarczyk, "Connected Components at
Scale via Local Contractions" (2018). Links are never expanded into all node pairs, so cost stays linear
even for a link shared by a third of all nodes. Components drop out once contracted to a single node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from partyloom.operators.grouping import aggregate_by
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join, lookup_join
from partyloom.storage.scratch import Materializer, materialize, temporary_tables


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its component's ``root`` (minimum node) and ``size``.

    ``memberships`` has the columns ``node`` and ``link``, of any orderable types. Nodes that share a
    non-null link are connected. Paths of any length are resolved, in a number of iterations that is
    logarithmic in the path length. ``memberships`` is read several times, so materialize it first if
    it is expensive to compute.
    """
    with temporary_tables(memberships.sparkSession) as materializer:
        labels = materialize(
            component_labels(build_star_edges(memberships), materializer), "labels"
        )
    components = aggregate_by(
        labels, ["label"], F.min("node").alias("root"), count("*").alias("size")
    )
    connected_nodes = inner_join(
        labels, components, ["label"], KeySample(labels, ["node"])
    )
    return lookup_join(
        memberships.select("node").distinct(), connected_nodes, ["node"]
    ).select(
        "node",
        coalesce("root", "node").alias("root"),
        coalesce("size", lit(1)).alias("size"),
    )


def component_labels(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Assign a component ``label`` to each ``node`` that ``edges`` connect to an ``other`` node.

    The label is one of the component's nodes. The result depends on tables written by ``materializer``.
    """
    edges = materializer(_symmetrize_edges(edges, "node", "other"))
    return _final_labels(
        _contract(edges, materializer) or [edges.toDF("node", "label")]
    )


def min_by_component(
    values: DataFrame, edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each ``node`` that has an edge, with the minimum ``value`` in its component as ``least``.

    ``values`` has one row per ``node``. The result depends on tables written by ``materializer``.
    """
    members = materializer(
        values.select("node", "value").join(
            component_labels(edges, materializer), "node"
        )
    )
    min_values = aggregate_by(members, ["label"], F.min("value").alias("least"))
    return inner_join(
        members, min_values, ["label"], KeySample(members, ["node"])
    ).select("node", "least")


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build a star graph per link, with an edge from each ``node`` to the link's minimum node, ``other``."""
    memberships = memberships.filter(col("link").isNotNull())
    hubs = aggregate_by(
        memberships, ["link"], F.min("node").alias("other"), count("*").alias("rows")
    )
    pairs = inner_join(
        memberships,
        hubs.filter(col("rows") > 1),
        ["link"],
        KeySample(memberships, ["node"]),
    )
    return pairs.filter(col("node") != col("other")).select("node", "other")


def _contract(edges: DataFrame, materializer: Materializer) -> list[DataFrame]:
    """Merge nodes into their lowest-ranked neighbour until no edges remain; return each iteration's node labels."""
    merges = []
    while not edges.isEmpty():
        # Reseeding the ranking shortens paths; reusing each seed for a second iteration collapses stars immediately.
        seed = len(merges) // 2
        min_rank_node = F.min(
            least(_hash_rank("node", seed), _hash_rank("other", seed))
        )["node"]
        labels = materializer(
            aggregate_by(edges, ["node"], min_rank_node.alias("label"))
        )
        merges.append(labels)
        sample = KeySample(edges, ["node", "other"])
        relabelled = inner_join(
            edges.filter(col("node") < col("other")), labels, ["node"], sample
        )
        relabelled = inner_join(
            relabelled, labels.toDF("other", "other_label"), ["other"], sample
        )
        edges = materializer(_symmetrize_edges(relabelled, "label", "other_label"))
    return merges


def _final_labels(merges: list[DataFrame]) -> DataFrame:
    """Resolve final labels by propagating them from the last (smallest) iteration back to the first."""
    labels = merges[-1]
    for merge in reversed(merges[:-1]):
        joined = lookup_join(
            merge, labels.toDF("label", "final"), ["label"], KeySample(merge, ["node"])
        )
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def _hash_rank(node: str, seed: int) -> Column:
    """Return a pseudorandom sort key for a node that is deterministic across task retries."""
    return struct(xxhash64(lit(seed), node).alias("rank"), col(node).alias("node"))


def _symmetrize_edges(pairs: DataFrame, first: str, second: str) -> DataFrame:
    edges = pairs.filter(col(first) != col(second))
    return edges.select(
        stack(lit(2), first, second, second, first).alias("node", "other")
    ).distinct()
