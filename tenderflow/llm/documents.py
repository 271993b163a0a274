"""Shared helpers for document operators: row keys, bounded sampling and chunked text UDFs."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tenderflow.session import broadcast_if_small, materialize

# Bytes of text processed in Python at a time, regardless of batch size. A chunk can exceed this by
# at most one text.
CHUNK_BYTES = 2**19
BATCH_BYTES = 2**21
MAX_LOOKUP_BYTES = 32 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_key(docs: DataFrame) -> Column:
    """Build a composite row key that handles null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        docs["doc_id"].isNull().alias("has_no_id"),
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def materialize_lookup_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the right side of a join whose left side may have skewed keys.

    The table is broadcast if its measured size is small enough. Otherwise both join inputs come
    directly from a shuffle, the plan shape that AQE needs to split skewed partitions across tasks.
    """
    return broadcast_if_small(materialize(rows, purpose), MAX_LOOKUP_BYTES)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def sample_by_id_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest ``doc_id`` hash, independent of partitioning."""
    id_hash = uniform("doc_id", F.lit("sample"))
    # Pre-filter so that each task does not have to send its own top ``max_rows`` rows.
    fraction = (1.2 * max_rows + 100) / max(rows.count(), 1)
    return rows.where(id_hash < fraction).orderBy(id_hash).limit(max_rows)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label_col`` and ``text`` for up to ``max_rows`` labelled documents.

    If an id has multiple labels or texts, the maximum of each is used.
    """
    valid_labels = (
        labels.select("doc_id", label_col)
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max(label_col).alias(label_col)), "labels"
    )
    sampled_labels = F.broadcast(sample_by_id_hash(valid_labels, max_rows))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return texts.groupBy("doc_id", label_col).agg(F.max("text").alias("text"))


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield whole ``texts`` in order, in chunks of about ``CHUNK_BYTES``. Nulls become ``""``."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    for start, end in zip([0, *split_indices], [*split_indices, len(texts)]):
        yield [text or "" for text in texts[start:end].to_pylist()]


def make_text_udf(
    func: Callable[[list[str]], Sequence], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which returns one value per text in a chunk.

    Spark's default Arrow batches of 10,000 texts are copied several times in off-heap memory, so
    this also caps the session's batch size at ``BATCH_BYTES`` unless a limit is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(chunk), arrow_type) for chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic so the optimizer does not duplicate the call in filters on its result.
    return F.arrow_udf(process_batch, data_type).asNondeterministic()
