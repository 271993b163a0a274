"""Hamming-distance similarity self-join of 64-bit fingerprints using the anchor points algorithm.

Anchors are the codewords of a covering code, so each fingerprint has a home anchor within the
covering radius. The build side of the join is keyed by home anchor. The probe side is replicated
to the anchors within the covering radius plus the distance threshold. By the triangle inequality,
these include the home anchor of every neighbour, so each near-duplicate pair shares a join key.

A code over all 64 bits would need thousands of probes, or have so few anchors that most pairs
become candidates. Instead, each half is covered separately by the perfect Hamming code of length
31 and covering radius 1. Neighbours differ by at most half the maximum distance in at least one
half, so that is the per-half threshold. This gives 2**27 anchors. Only the neighbour with the
lower home anchor needs to probe, so distance 4 takes an average of 157 probes of one long each,
regardless of corpus size. Within an anchor, build rows are indexed by subsets of their bits
(multi-index hashing), so each probe is compared with only a few of them.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.components import (
    EDGE_SCHEMA,
    MAX_EDGES_IN_MEMORY,
    contract_edges,
    to_edge_batch,
)
from tenderflow.llm.documents import materialize_lookup_table, uniform
from tenderflow.llm.words import combine_hashes
from tenderflow.session import get_shuffle_partitions

PARITY_BITS = 5
CODE_BITS = 2**PARITY_BITS - 1
COVERING_RADIUS = 1
NUM_HALVES = 2

_PROBES_PER_SHARD = 400_000
_SAMPLES_PER_CELL = 20


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    build_rows_per_cell: int = 2_000,
    probe_rows_per_cell: int = 100_000,
) -> DataFrame:
    """Return edges with the same connected components as the near-duplicate fingerprint graph.

    The edges follow ``EDGE_SCHEMA`` and connect distinct fingerprints. Each task emits a spanning
    forest instead of all matching pairs. Skewed anchors are salted into a grid of cells of the
    given size, in which every build row still shares a cell with every probe row. Grid sizes are
    estimated from a sample, which does not affect the resulting components.
    """
    flip_masks = build_anchor_flip_masks(COVERING_RADIUS + max_distance // NUM_HALVES)
    sample_fraction = min(1.0, _SAMPLES_PER_CELL / build_rows_per_cell)
    sampled_probes = _generate_probes(
        _assign_home_anchors(
            fingerprints.filter(uniform("fingerprint") < sample_fraction)
        ),
        flip_masks,
    )
    build_row_count = F.count_if(F.col("anchor") == F.col("home"))
    grid_sizes = sampled_probes.groupBy("anchor").agg(
        F.ceil(build_row_count / sample_fraction / build_rows_per_cell).alias(
            "grid_rows"
        ),
        F.ceil(F.count("*") / sample_fraction / probe_rows_per_cell).alias(
            "grid_columns"
        ),
    )
    grid_sizes = materialize_lookup_table(
        grid_sizes.filter("grid_rows > 1 OR grid_columns > 1"), "crowded-anchors"
    )

    estimated_probes = fingerprints.count() * len(flip_masks[0])
    num_shards = max(
        estimated_probes // _PROBES_PER_SHARD,
        8 * get_shuffle_partitions(fingerprints.sparkSession),
    )

    def salt_and_group(df: DataFrame, salt_axis: str, replication_axis: str):
        salt = F.pmod(F.hash("fingerprint"), F.greatest(salt_axis, F.lit(1)))
        replica_index = F.explode(
            F.sequence(F.lit(1), F.greatest(replication_axis, F.lit(1)))
        )
        salted = df.join(grid_sizes, "anchor", "left").select(
            "fingerprint",
            "anchor",
            (salt + 1).alias(salt_axis),
            replica_index.alias(replication_axis),
        )
        cell_key = F.hash("anchor", "grid_rows", "grid_columns")
        sharded = salted.select(F.pmod(cell_key, num_shards), cell_key, "fingerprint")
        return sharded.toDF("shard", "cell", "fingerprint").groupBy("shard")

    def find_shard_edges(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                to_edge_batch(
                    _build_spanning_forest(build_side, probe_side, max_distance)
                )
            ]
        )

    build_df = _assign_home_anchors(fingerprints).withColumnRenamed("home", "anchor")
    probe_df = _generate_probes(_assign_home_anchors(fingerprints), flip_masks)
    return (
        salt_and_group(build_df, "grid_rows", "grid_columns")
        .cogroup(salt_and_group(probe_df, "grid_columns", "grid_rows"))
        .applyInArrow(find_shard_edges, EDGE_SCHEMA)
    )


def build_anchor_flip_masks(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to ``radius`` bits that map a word to an anchor.

    The syndrome is the XOR of the 1-based positions of a word's set bits. Anchors have syndrome 0.
    """
    flip_masks = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return flip_masks


def _compute_syndrome(word: Column) -> Column:
    def compute_parity(parity_bit: int) -> Column:
        mask = sum(
            1 << (pos - 1) for pos in range(1, CODE_BITS + 1) if pos >> parity_bit & 1
        )
        return F.bit_count(word.bitwiseAND(mask)) % 2 * 2**parity_bit

    return reduce(add, map(compute_parity, range(PARITY_BITS)))


def _assign_home_anchors(fingerprints: DataFrame) -> DataFrame:
    """Return one row per half with its nearest anchor. Bits above the code identify the half."""
    halves = [
        F.shiftrightunsigned("fingerprint", 64 // NUM_HALVES * half).bitwiseAND(
            2**CODE_BITS - 1
        )
        + (half << CODE_BITS)
        for half in range(NUM_HALVES)
    ]
    words = fingerprints.select(
        "fingerprint", F.explode(F.array(*halves)).alias("word")
    )
    return words.withColumn("syndrome", _compute_syndrome(F.col("word"))).selectExpr(
        "fingerprint",
        "syndrome",
        "word ^ shiftright(shiftleft(1L, syndrome), 1) AS home",
        "word",
    )


def _generate_probes(home_anchors: DataFrame, flip_masks: list[list[int]]) -> DataFrame:
    masks_by_syndrome = F.from_json(F.lit(json.dumps(flip_masks)), "array<array<long>>")
    exploded = home_anchors.withColumn(
        "flip", F.explode(F.get(masks_by_syndrome, "syndrome"))
    )
    probes = exploded.selectExpr("fingerprint", "home", "word ^ flip AS anchor")
    return probes.filter("anchor >= home")


def _build_spanning_forest(
    build_side: pa.Table, probe_side: pa.Table, max_distance: int
) -> np.ndarray:
    """Return a spanning forest of the near-duplicate (probe, build) pairs within each cell."""
    probe_side = probe_side.filter(pc.is_in(probe_side["cell"], build_side["cell"]))
    edge_buffer = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for probe_fingerprints, build_fingerprints in _iter_candidate_pairs(
        build_side, probe_side, parts=max_distance + 1
    ):
        is_match = (
            np.bitwise_count((probe_fingerprints ^ build_fingerprints).view(np.uint64))
            <= max_distance
        )
        edge_buffer.append(
            np.stack([probe_fingerprints[is_match], build_fingerprints[is_match]])
        )
        num_buffered += edge_buffer[-1].shape[1]
        if num_buffered >= MAX_EDGES_IN_MEMORY:
            edge_buffer = [contract_edges(np.hstack(edge_buffer))]
            num_buffered = 0
    return contract_edges(np.hstack(edge_buffer))


def _iter_candidate_pairs(
    build_side: pa.Table, probe_side: pa.Table, parts: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-cell pairs that match exactly on at least one of ``parts`` disjoint bit subsets.

    By the pigeonhole principle, this includes all near-duplicate pairs. Iteration is vectorised:
    each batch pairs every remaining probe row with its next matching build row.
    """

    def sort_by_part_key(table: pa.Table, part: int) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(sum(1 << bit for bit in range(part, 64, parts)))
        fingerprints = table["fingerprint"].to_numpy()
        keys = combine_hashes(
            table["cell"].to_numpy(), fingerprints.view(np.uint64) & mask
        )
        order = np.argsort(keys)
        return keys[order], fingerprints[order]

    for part in range(parts):
        build_keys, build_fingerprints = sort_by_part_key(build_side, part)
        probe_keys, probe_fingerprints = sort_by_part_key(probe_side, part)
        cursor = np.searchsorted(build_keys, probe_keys, "left")
        stop = np.searchsorted(build_keys, probe_keys, "right")
        while (has_next := cursor < stop).any():
            probe_fingerprints = probe_fingerprints[has_next]
            cursor = cursor[has_next]
            stop = stop[has_next]
            yield probe_fingerprints, build_fingerprints[cursor]
            cursor = cursor + 1
