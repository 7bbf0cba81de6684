"""Iterative graph algorithms on a table of edges from `source` to `target`.

Each iteration is a join and an aggregation, so a high-degree node's edges are spread across tasks.
Results are checkpointed to the shared scratch folder, which truncates lineage and limits
recomputation after an executor failure to the work since the last checkpoint.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.frames import union_by_name, to_undirected_edges
from clicktide.operators.joins import join_lookup
from clicktide.operators.rollup import with_share
from clicktide.storage.scratch import materialize

CHECKPOINT_INTERVAL = 5
MAX_LOOSE_LEVELS = 16


def weighted_page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given distinct edges with a `weight`.

    Scores start uniform. Mass shared equally by all nodes (teleportation and dangling node scores)
    is routed through a virtual null node, whose score is the amount each node receives in the next
    iteration. Each iteration is then a single sparse matrix product with no global sum.
    """
    endpoints = union_by_name(
        edges.select(F.col("source").alias("node"), F.lit(False).alias("dead_end")),
        edges.select(F.col("target").alias("node"), F.lit(True).alias("dead_end")),
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.bool_and("dead_end").alias("dead_end")), "nodes"
    )
    node_count, dangling_count = nodes.agg(F.count("*"), F.count_if("dead_end")).first()
    uniform_share = 1 / max(node_count, 1)
    dangling_share = dangling_count * uniform_share

    transitions = with_share(edges, ["source"], "weight", "share").select(
        "source", "target", (F.col("share") * damping).alias("factor")
    )
    dangling_nodes = nodes.filter("dead_end").select(F.col("node").alias("target"))
    transitions_to_dangling = join_lookup(
        transitions, dangling_nodes, ["target"], "left_semi"
    )
    virtual_node = edges.sparkSession.range(1)
    matrix = union_by_name(
        transitions,
        nodes.select(F.col("node").alias("target"), F.lit(1.0).alias("factor")),
        nodes.select(
            F.col("node").alias("source"),
            F.lit((1 - damping) * uniform_share).alias("factor"),
        ),
        transitions_to_dangling.select(
            "source", (F.col("factor") * damping * uniform_share).alias("factor")
        ),
        virtual_node.select(F.lit(damping * dangling_share).alias("factor")),
    )
    matrix = materialize(matrix.withColumnRenamed("source", "node"), "matrix")

    scores = union_by_name(
        nodes.select("node", F.lit(uniform_share).alias("score")),
        virtual_node.select(
            F.lit((1 - damping + damping * dangling_share) * uniform_share).alias(
                "score"
            )
        ),
    )
    for iteration in range(1, iterations + 1):
        new_score = F.sum(F.col("score") * F.col("factor")).alias("score")
        contributions = join_lookup(matrix, scores, ["node"], "inner")
        scores = contributions.groupBy(F.col("target").alias("node")).agg(new_score)
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
    return scores.filter(F.col("node").isNotNull())


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Find each `node` reachable from `start` and its `depth` by breadth-first search.

    `via` is the node's predecessor on a shortest path, with ties broken by the smallest node.
    """
    origin = edges.sparkSession.range(1).select(
        F.lit(start).alias("node"),
        F.lit(None).cast("string").alias("via"),
        F.lit(0).alias("depth"),
    )
    frontier, visited = origin, [origin]
    for depth in count(1):
        outgoing_edges = join_lookup(
            edges, frontier.select("node").toDF("source"), ["source"], "left_semi"
        )
        neighbours = outgoing_edges.groupBy(F.col("target").alias("node")).agg(
            F.min("source").alias("via")
        )
        unvisited = neighbours.join(
            union_by_name(*visited), "node", "left_anti"
        ).withColumn("depth", F.lit(depth))
        frontier = materialize(unvisited, "level")
        if frontier.isEmpty():
            return union_by_name(*visited)
        if len(visited) >= MAX_LOOSE_LEVELS:
            visited = [materialize(union_by_name(*visited), "reached")]
        visited.append(frontier)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into its minimum neighbour under a new pseudo-random order. The graph shrinks by a constant
    factor each time, so even a long chain converges in a logarithmic number of iterations.
    """
    remaining_edges = materialize(
        edges.select("source", "target").filter("source != target"), "edges"
    )
    merges = []
    while not (merges and remaining_edges.isEmpty()):
        merges.append(
            materialize(
                _label_by_min_neighbour(remaining_edges, seed=len(merges)), "merges"
            )
        )
        contracted_edges = _relabel(
            _relabel(remaining_edges, "source", merges[-1]), "target", merges[-1]
        )
        remaining_edges = materialize(
            to_undirected_edges(contracted_edges, "source", "target"), "edges"
        )

    labels = merges.pop()
    while merges:
        labels = _relabel(merges.pop(), "component", labels)
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Set `component` to the node with the lowest seeded hash among each node and its neighbours."""
    endpoint_cols = ("source", "target")
    hashed_endpoints = (
        F.struct(F.xxhash64(name, F.lit(seed)), F.col(name).alias("node"))
        for name in endpoint_cols
    )
    candidates = edges.select(
        F.explode(F.array(*endpoint_cols)).alias("node"),
        F.least(*hashed_endpoints).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving nodes not in `labels` unchanged."""
    relabelled = join_lookup(df, labels.toDF(column, "_label"), [column])
    return relabelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
