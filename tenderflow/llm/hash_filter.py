"""A Bloom filter built with Spark and probed with NumPy on the executors."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 32 MiB. Beyond that, more members only raise the false positive rate.
MAX_BITS = 2**28

_BITS_PER_MEMBER = 512
_PROBE_SHIFTS = (36, 18, 0)


def broadcast_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Build a Bloom filter from the 64-bit hashes in ``column`` and broadcast its bit array."""
    num_bits = min(2 ** ((df.count() + 1) * _BITS_PER_MEMBER).bit_length(), MAX_BITS)
    probes = [
        F.shiftrightunsigned(column, shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_slots = (
        df.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("slot"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(num_bits // 64, np.int64)
    bits[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bits)


def probe_bloom_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` found in the filter. May include false positives."""
    hashes, indices = hashes.view(np.int64), np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_index = (hashes >> shift) & (64 * len(bits) - 1)
        hits = np.flatnonzero((bits[bit_index >> 6] >> (bit_index & 63)) & 1)
        hashes, indices = hashes[hits], indices[hits]
    return indices
