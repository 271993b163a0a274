import random
import re
from itertools import combinations

import pytest
import xxhash

from tenderflow.llm import components
from tenderflow.llm.anchors import build_anchor_flip_masks, find_near_duplicate_edges
from tenderflow.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, row
from tests.support import make_df, session_settings


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return groups


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(1, 1500)
    variants = [
        row(10 + i, f"{base_text} {generate_text(i, 4 * i)}") for i in range(12)
    ]
    unrelated = [row(100 + i, generate_text(100 + i, i)) for i in range(1, 20)]
    return [
        *variants,
        *unrelated,
        row(5, base_text.upper()),
        row(6, base_text.replace(" ", "\t\v")),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    """Return each row's ID, fingerprint and its component's minimum ID, by comparing all pairs."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct = {simhash for _, simhash in fingerprints}
    groups = find_connected_components(distinct, find_near_duplicate_pairs(distinct, 4))
    assert any(len(group) > 2 for group in groups.values())

    def get_component_id(simhash: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other in fingerprints
            if other in groups[simhash] and doc_id is not None
        ]
        return min(ids, default=None)

    return [
        (doc_id, simhash, get_component_id(simhash)) for doc_id, simhash in fingerprints
    ]


def test_groups_match_brute_force_comparison(spark, rows, expected):
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    unsigned = [
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in actual
    ]
    assert sorted(unsigned, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row.doc_id, fingerprint(row.text or "") % 2**64)
        for row in deduplicated_df.collect()
    ]
    representatives = {
        (doc_id, simhash)
        for doc_id, simhash, component_id in expected
        if doc_id == component_id
    }
    assert sorted(actual, key=str) == sorted(representatives, key=str)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "distance, cell", [(4, (2_000, 100_000)), (5, (3, 40)), (1, (3, 40))]
)
def test_edges_preserve_connectivity_when_anchor_buckets_are_split(
    spark, distance, cell
):
    rng, fingerprints = random.Random(distance), set()
    for cluster in range(150):
        centre = rng.getrandbits(64)
        for n_flips in (
            [0, distance] if cluster else [rng.randrange(7) for _ in range(150)]
        ):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            )
    fingerprints = [simhash - 2**63 for simhash in fingerprints]
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = find_near_duplicate_edges(fingerprints_df, distance, *cell).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_covering_code_covers_every_word_exactly_once():
    assert [len(flip_masks) for flip_masks in build_anchor_flip_masks(1)] == [1] * 32


def test_connected_components_merges_long_path_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 60)
    path_edges = [*zip(nodes[:49], nodes[1:50]), *zip(nodes[50:], nodes[51:])]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in path_edges], components.EDGE_SCHEMA
    )
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, multi_partition_conf):
        roots = components.connected_components(edges_df.repartition(4)).collect()
    expected_roots = {
        node: min(group)
        for node, group in find_connected_components(nodes, path_edges).items()
    }
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
