"""Near-duplicate detection that groups documents by SimHash fingerprint Hamming distance."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.anchors import find_near_duplicate_edges
from tenderflow.llm.components import connected_components
from tenderflow.llm.documents import (
    document_key,
    materialize_lookup_table,
    make_text_udf,
)
from tenderflow.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_BYTE_OFFSETS = np.arange(0, 8 * 256, 256, dtype=np.uint16)


def fingerprint(text: str, shingle_size: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long, with the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, A-Z are lowercased, and shingles are hashed with XXH64.
    Repeated shingles count every time. A text with fewer than ``shingle_size`` words is a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_size, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BITS_OF_BYTE
    )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Null and empty texts have fingerprint zero and are linked like any other. Texts
    are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    members = _with_canonical_key(docs, shingle_size, max_distance)
    return members.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns.

    Ties are broken by text hash, and exact duplicates are reduced to one row.
    """
    members = _with_canonical_key(docs, shingle_size, max_distance)
    key_counts = members.groupBy("key", F.expr("key = first").alias("stays")).count()
    dup_keys = materialize_lookup_table(
        key_counts.filter("NOT stays OR count > 1"), "surplus-documents"
    )
    exact_dup_keys = materialize_lookup_table(dup_keys.filter("stays"), "repeated-rows")

    unique_rows = docs.join(dup_keys, document_key(docs) == dup_keys["key"], "anti")
    exact_dups = docs.join(
        exact_dup_keys, document_key(docs) == exact_dup_keys["key"], "semi"
    )
    deduplicated = exact_dups.groupBy(document_key(docs)).agg(
        F.first(F.struct("*")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _with_canonical_key(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's minimum key as ``first``.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search.
    """
    simhash_udf = make_text_udf(
        lambda texts: [fingerprint(t, shingle_size) for t in texts], "long"
    )
    hashed = docs.select(
        document_key(docs).alias("key"), simhash_udf("text").alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints")
    distinct_fingerprints = hashed.groupBy("fingerprint").agg(
        F.min("key").alias("first")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")

    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_root = distinct_fingerprints.join(components, "fingerprint", "left")
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))

    # Materialize the right side of each join so that AQE can split a large group's skewed partition.
    min_keys = materialize(
        with_root.groupBy("root").agg(F.min("first").alias("first")), "group-firsts"
    )
    groups = (
        with_root.drop("first").join(min_keys, "root").select("fingerprint", "first")
    )
    return hashed.join(materialize(groups, "fingerprint-groups"), "fingerprint")
