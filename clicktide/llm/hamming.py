"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

If two fingerprints differ in at most `d` bits, one of their halves differs in at most `d // 2`
(Norouzi, Punjani and Fleet, 2012). Each fingerprint is therefore indexed in one hash bucket
(`cell`) per half, and probes the buckets in a small Hamming ball around each half. The resulting
candidates are verified on all 64 bits.

Many near-duplicates would skew a bucket, and comparing them all would be quadratic. An oversized
bucket is instead re-indexed in the same way, on the bits its members are not yet known to share.
Every searched bucket thus has at most `cell_size` members, and no link is missed.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.llm.batches import Batches, map_batches
from clicktide.operators.joins import join_lookup, broadcast_if_few_rows
from clicktide.storage.scratch import materialize

CELL_SIZE = 512
SEGMENT_WIDTHS = (32, 16, 8, 4, 2, 1)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return (`source`, `target`) edges spanning the graph of pairs within `max_distance` bits.

    `fingerprints` must hold distinct values in a bigint column `fingerprint`. Each task reduces its
    verified pairs to spanning stars, so a dense cluster never expands into all pairwise edges.
    """
    index = fingerprints.select(
        "fingerprint", F.lit(0).alias("cell"), F.lit(0).alias("shift")
    )
    probes = index.withColumn("budget", F.lit(max_distance))
    candidate_dfs = []
    for width in SEGMENT_WIDTHS:
        index = _split_segments(index, width).withColumn(
            "cell", F.xxhash64("cell", "half", "segment")
        )
        probes = _probe(_split_segments(probes, width), width, max_distance)
        is_skewed = (F.col("count") > cell_size) & F.lit(2**width > max(cell_size, 2))
        skewed = materialize(
            index.groupBy("cell").count().filter(is_skewed).drop("count"), "cells"
        )
        is_last_level, skewed = skewed.isEmpty(), broadcast_if_few_rows(skewed)

        index_side, probe_side = (
            df.join(skewed, "cell", "left_anti") for df in (index, probes)
        )
        buckets = index_side.groupBy("cell").agg(
            F.collect_list("fingerprint").alias("members")
        )
        # Force a sort-merge join. Spark estimates both sides from the materialized fingerprints
        # and would broadcast, even though each fingerprint expands to dozens of rows.
        candidates = join_lookup(probe_side, buckets.hint("merge"), ["cell"], "inner")
        candidates = candidates.select("fingerprint", "members")
        candidate_dfs.append(
            candidates.filter(F.col("members") != F.array("fingerprint"))
        )
        if is_last_level:
            break
        index = materialize(index.join(skewed, "cell", "left_semi"), "table")
        probes = materialize(probes.join(skewed, "cell", "left_semi"), "probes")
    verify = partial(_verify_candidate_edges, max_distance=max_distance)
    return map_batches(
        union_by_name(*candidate_dfs), verify, "source bigint, target bigint"
    )


def _split_segments(df: DataFrame, width: int) -> DataFrame:
    """Emit a row per half of the `2 * width` bits at `shift`, moving `shift` to the other half."""
    return df.withColumn("half", F.explode(F.lit([0, 1]))).withColumns(
        {
            "segment": F.expr(
                f"shiftright(fingerprint, shift + half * {width}) & {2**width - 1}L"
            ),
            "shift": F.expr(f"shift + (1 - half) * {width}"),
        }
    )


def _probe(segments: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Return the buckets to probe for each half, with the distance `budget` left for the other."""
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    flip_masks = F.lit(np.array(hamming_ball, np.int64))
    probe_segment = F.col("segment").bitwiseXOR(F.col("flip"))
    # The low half already covers an even split of the budget, so the high half can skip it.
    probes = segments.withColumn("flip", F.explode(flip_masks)).filter(
        "2 * bit_count(flip) + half <= budget"
    )
    if width == SEGMENT_WIDTHS[0]:
        # The first level is a symmetric self-join, so probing in one direction finds every pair.
        probes = probes.filter(probe_segment <= F.col("segment"))
    return probes.select(
        "fingerprint",
        F.xxhash64("cell", "half", probe_segment).alias("cell"),
        "shift",
        F.expr("budget - bit_count(flip)").alias("budget"),
    )


def _verify_candidate_edges(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["members"].value_lengths()
        )
        is_match = np.bitwise_count((probes ^ members).view(np.uint64)) <= max_distance
        yield pa.record_batch(
            _build_star_edges(probes[is_match], members[is_match]),
            names=["source", "target"],
        )


def _build_star_edges(sources: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Link each node to the smallest node in its connected component, omitting self-loops."""
    nodes, edges = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    is_child = nodes != nodes[root]
    return [nodes[is_child], nodes[root[is_child]]]
