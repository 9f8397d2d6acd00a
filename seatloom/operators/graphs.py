"""Connected components and shortest paths, computed with iterative joins over progressively smaller tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.operators.relational import lookup
from seatloom.scratch import materialize

# Most of a hub network is reachable within this many legs, where larger strides would only multiply the candidates.
SINGLE_LEG_PASSES = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of nodes that share a key, directly or transitively.

    `edges` has a bigint `node` and a non-null `key`. The result maps each node that shares a key with another
    to an arbitrary but deterministic `group`. Node pairs are never generated, so a key may have any number of nodes.

    Each iteration merges every node into its first neighbour in a reseeded hash order. This contracts even long
    paths by a constant factor, as in Boegeholz, Brand and Todor, "In-database connected component
    analysis" (2020). Converged components are excluded from later iterations.
    """
    mappings = []
    while True:
        shared = (F.min("node") < F.max("node")).alias("shared")
        keys = (
            edges.groupBy("key")
            .agg(_pick_random_node("node", len(mappings)).alias("anchor"), shared)
            .filter("shared")
        )
        anchors = materialize(keys.select("key", "anchor"))
        if mappings and anchors.isEmpty():
            break
        node_anchors = materialize(
            lookup(edges, anchors, ["key"]).drop("key").distinct()
        )
        mappings.append(
            node_anchors.groupBy("node").agg(
                _pick_random_node("anchor", len(mappings)).alias("group")
            )
        )
        # Keys with the same anchor node are connected through it, so the anchor replaces them in later iterations.
        edges = (
            lookup(node_anchors, mappings[-1], ["node"])
            .select("group", "anchor")
            .toDF("node", "key")
            .distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, components.toDF("group", "final"), ["group"], "left")
        components = materialize(
            resolved.select("node", F.coalesce("final", "group").alias("group"))
        )
    return components


def find_shortest_trips(flights: DataFrame) -> DataFrame:
    """Return the minimum number of legs and the `first_stop` from each origin to every other reachable airport.

    Ties are broken by the lowest first stop. This is a breadth-first search from all airports at once that
    expands only the frontier. After the first few legs, the frontier is extended by entire known trips, so
    even long paths need few iterations.
    """
    pair = ["origin", "destination"]
    legs = flights.select(pair).filter("origin <> destination").distinct()
    frontier = visited = materialize(
        legs.withColumns({"n_legs": F.lit(1), "first_stop": F.col("destination")})
    )
    depth = 1
    while not frontier.isEmpty():
        stride = max(1, depth - SINGLE_LEG_PASSES + 1)
        extensions = (
            visited.filter(F.col("n_legs") <= stride)
            .select(*pair, "n_legs")
            .toDF("via", "destination", "more")
        )
        trip = F.struct((F.col("more") + depth).alias("n_legs"), "first_stop")
        candidates = (
            lookup(
                frontier.withColumnRenamed("destination", "via"), extensions, ["via"]
            )
            .filter("origin <> destination")
            .groupBy(pair)
            .agg(F.min(trip).alias("best"))
            .select(*pair, "best.*")
        )
        new_trips = materialize(candidates.join(visited, pair, "left_anti"))
        depth += stride
        frontier = new_trips.filter(F.col("n_legs") == depth)
        visited = visited.union(new_trips)
    return visited


def _pick_random_node(node_col: str, seed: int) -> Column:
    """Select the node with the lowest seeded hash in each group. Distinct nodes never tie."""
    return F.min_by(node_col, F.xxhash64(F.lit(seed), node_col))
