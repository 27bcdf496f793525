"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64

from dealvault.operators.joins import MaterializedLookup
from dealvault.session import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every node in the edge list ``(a, b)``.

    Each component is labelled with an arbitrary member node. In each iteration, every node points to its
    lowest-hash neighbour and merges into that neighbour or the node it points to, whichever has the lower
    hash. Self-loops are then dropped. A star or clique takes one iteration. Reseeding the hash each
    iteration shrinks any graph by a constant factor in expectation, so even a long chain takes only
    O(log n) iterations ("randomised contraction", Bögeholz, Brand and Todor, 2020).
    """
    merge_maps = []
    edges = materialize(edges.toDF("a", "b"))
    for seed in count():
        merge_maps.append(MaterializedLookup(_find_merge_targets(edges, seed)))
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, merge_maps[-1])
        )
        if not edge_count:
            break
    components = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        resolved = components.add_to(merge_map.rows.toDF("start", "node"), ["node"])
        components = MaterializedLookup(
            resolved.selectExpr("start AS node", "coalesce(target, node) AS target")
        )
    return components.rows.toDF("node", "component")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def build_directed_edge(src: str, dst: str) -> Column:
        ranked_neighbour = struct(
            xxhash64(dst, lit(seed)).alias("rank"), col(dst).alias("node")
        )
        return struct(col(src).alias("node"), ranked_neighbour.alias("best"))

    directed_edges = edges.select(
        inline(array(build_directed_edge("a", "b"), build_directed_edge("b", "a")))
    )
    pointers = MaterializedLookup(
        directed_edges.groupBy("node").agg(F.min("best").alias("best"))
    )
    two_hop_paths = pointers.add_to(
        pointers.rows.selectExpr("node AS start", "best AS near", "best.node"), ["node"]
    )
    return two_hop_paths.selectExpr("start AS node", "least(near, best).node AS target")


def _contract_edges(edges: DataFrame, merge_map: MaterializedLookup) -> DataFrame:
    src_mapped = merge_map.add_to(
        edges.toDF("node", "b"), ["node"], "inner"
    ).selectExpr("target AS a", "b AS node")
    contracted = merge_map.add_to(src_mapped, ["node"], "inner").filter("a != target")
    return contracted.selectExpr(
        "least(a, target) AS a", "greatest(a, target) AS b"
    ).distinct()
