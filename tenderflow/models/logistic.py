"""Multinomial logistic regression fitted in a few passes over the data.

MLlib's L-BFGS caches the full dataset and scans it a hundred times or more. For models with few
weights Newton's method is feasible, with each task summing the loss, gradient and Hessian of its
partition. A size-limited sample is used only as a warm start: all later steps and the convergence
check use the full dataset. Transferring individual rows to Python costs more than computing those
sums, so rows are serialised once into compressed Arrow blocks that are cached across iterations.

Weight matrices have one row per class, with the intercept in the last column.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.operators.shaping import evaluated_once
from tenderflow.session import cached

MAX_ITERATIONS = 1000
# The Hessian is quadratic in the number of weights; above this limit L-BFGS is cheaper.
MAX_WEIGHTS = 400

_START_ROWS = 100_000
# Convergence tolerance: the allowed gap to the minimum, relative to the objective.
_TOLERANCE = 1e-7
# Chunks are small enough for the intermediate arrays to stay in the CPU cache.
_ROWS_PER_CHUNK = 1024


def fit_logistic_newton(
    rows: DataFrame, input_cols: Sequence[str], class_counts: Sequence[int]
) -> LogisticRegressionModel:
    """Minimise the summed log loss of ``label`` plus half the squared ``input_cols`` weights."""
    fractions = np.minimum(_START_ROWS / len(class_counts) / np.array(class_counts), 1)
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("start"), "row_id", *input_cols), 1
    ) / float(2**63)
    label = F.col("label").cast("int")
    is_sampled = (uniform_hash <= F.get(F.lit(fractions.tolist()), label)).alias(
        "is_drawn"
    )
    flagged_df = rows.select(label, *input_cols, is_sampled)
    with cached(
        flagged_df.mapInArrow(_serialize_batches, "rows binary, drawn binary")
    ) as blocks:
        sample_df = blocks.select("drawn").mapInArrow(
            _deserialize_batches, flagged_df.drop("is_drawn").schema
        )
        sample_loss_fn = partial(
            _sums, sample_df.toArrow().combine_chunks(), class_weights=1 / fractions
        )
        initial_weights = _minimise_newton(
            sample_loss_fn, np.zeros((len(class_counts), len(input_cols) + 1))
        )
        weights = _minimise_newton(
            partial(_sums_of_table, blocks.select("rows")), initial_weights
        )
    return _to_mllib_model(rows.sparkSession, weights)


def with_odds(
    rows: DataFrame,
    model: LogisticRegressionModel,
    input_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the array column ``name`` with each class's odds relative to the most likely class.

    The steps are evaluated separately because fusing them generates a method too large for the JVM
    to compile.
    """
    weights = np.c_[
        model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    ].tolist()
    terms = [*(f"`{column}`" for column in input_cols), "1D"]
    margins = (
        " + ".join(f"{w!r}D * {term}" for w, term in zip(row, terms)) for row in weights
    )
    odds = (F.exp(F.col(name)[i] - F.array_max(name)) for i in range(len(weights)))
    rows = evaluated_once(
        evaluated_once(rows).withColumn(name, F.array(*map(F.expr, margins)))
    )
    return evaluated_once(rows.withColumn(name, F.array(*odds)))


def _minimise_newton(
    loss_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Newton's method with backtracking, halving any step that increases the objective."""
    num_weights = weights.size
    num_terms = weights.shape[1]
    is_intercept = np.arange(num_weights) % num_terms == num_terms - 1
    # The loss is invariant to a common shift of the intercepts; the outer product prevents steps
    # in that direction.
    penalty_hessian = np.diag(1.0 - is_intercept) + np.outer(is_intercept, is_intercept)
    best_objective = np.inf
    step = np.zeros(num_weights)
    for _ in range(MAX_ITERATIONS):
        candidate = weights - step.reshape(weights.shape)
        sums = loss_fn(candidate)
        penalised_weights = candidate.ravel() * ~is_intercept
        objective = sums[0] + penalised_weights @ penalised_weights / 2
        if not np.isfinite(objective):
            raise ValueError("A logistic model needs finite features")
        if objective > best_objective:
            step /= 2
            continue
        weights = candidate
        best_objective = objective
        gradient = sums[1 : num_weights + 1] + penalised_weights
        hessian = (
            sums[num_weights + 1 :].reshape(num_weights, num_weights) + penalty_hessian
        )
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        if gradient @ step / 2 <= _TOLERANCE * objective:
            break
    return weights


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch to one row of two blocks: all ``rows`` and the ``drawn`` sample."""

    def serialize(rows: pa.RecordBatch) -> list[bytes]:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        return [sink.getvalue().to_pybytes()]

    for batch in batches:
        rows = batch.drop_columns("is_drawn")
        yield pa.record_batch(
            {
                "rows": serialize(rows),
                "drawn": serialize(rows.filter(batch["is_drawn"])),
            }
        )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            yield from pa.ipc.open_stream(block.as_py())


def _sums_of_table(blocks: DataFrame, weights: np.ndarray) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + weights.size + weights.size**2)
        for rows in _deserialize_batches(batches):
            total += _sums(rows, weights, np.ones(len(weights)))
        yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    partial_sums = blocks.mapInArrow(sum_partition, "place long, value double")
    totals = partial_sums.groupBy("place").agg(F.sum("value").alias("value"))
    return totals.toArrow().sort_by("place")["value"].to_numpy()


def _sums(
    batch: pa.RecordBatch | pa.Table, weights: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return the log loss, gradient and Hessian of (label, features...) rows as a flat array."""
    labels, *columns = (np.asarray(column) for column in batch.columns)
    columns.append(np.ones(len(labels)))
    total = np.zeros(1 + weights.size + weights.size**2)
    for start in range(0, len(labels), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        features = np.array([column[chunk] for column in columns])
        total += _compute_loss_and_derivatives(
            labels[chunk], features, weights, class_weights[labels[chunk]]
        )
    return total


def _compute_loss_and_derivatives(
    labels: np.ndarray,
    features: np.ndarray,
    weights: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    classes = np.arange(len(weights))
    margins = weights @ features
    margins -= margins.max(0)
    log_probs = margins - np.log(np.exp(margins).sum(0))
    probs = np.exp(log_probs)
    one_hot_labels = classes[:, None] == labels

    # One matrix product gives the Hessian blocks of all class pairs. Each class's blocks sum to
    # zero, which determines the diagonal blocks.
    weighted_features = ((np.sqrt(sample_weights) * probs)[:, None] * features).reshape(
        weights.size, -1
    )
    hessian = -(weighted_features @ weighted_features.T).reshape(weights.shape * 2)
    hessian[classes, :, classes] = 0
    hessian[classes, :, classes] = -hessian.sum(2)
    gradient = (sample_weights * (probs - one_hot_labels)) @ features.T
    loss = -(sample_weights * log_probs * one_hot_labels).sum()
    return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])


def _to_mllib_model(
    spark: SparkSession, weights: np.ndarray
) -> LogisticRegressionModel:
    """Build an MLlib model with the given weights.

    There is no public constructor, so this fits dummy data with equal lower and upper bounds.
    """
    coefficients = Matrices.dense(*weights[:, :-1].shape, weights[:, :-1].ravel("F"))
    intercepts = Vectors.dense(weights[:, -1].tolist())
    label = F.col("id").cast("double")
    dummy_df = spark.range(len(weights), numPartitions=1).select(
        label.alias("label"),
        array_to_vector(F.array_repeat(label, coefficients.numCols)).alias("features"),
    )
    return LogisticRegression(
        family="multinomial",
        maxIter=0,
        lowerBoundsOnCoefficients=coefficients,
        upperBoundsOnCoefficients=coefficients,
        lowerBoundsOnIntercepts=intercepts,
        upperBoundsOnIntercepts=intercepts,
    ).fit(dummy_df)
