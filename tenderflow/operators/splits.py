"""Deterministic training splits and cross-validation folds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
SPLIT_NAMES = ("train", "validation", "test")


def assign_split(attempts: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split_name``: ``train``, ``validation`` or ``test``, in an 80/10/10 ratio.

    Assignment is based on a hash of ``row_id``, so an attempt stays in the same split when the
    table grows, the row order changes, or a task is retried.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "row_id"), 10)
    split_name = (
        F.when(bucket < 8, "train").when(bucket == 8, "validation").otherwise("test")
    )
    return attempts.withColumn("split_name", split_name)


def filter_training_rows(examples: DataFrame) -> DataFrame:
    """Return the training split, used to fit models and scalers."""
    return examples.filter(F.col("split_name") == "train")


def filter_holdout_rows(examples: DataFrame) -> DataFrame:
    """Return the validation and test splits."""
    return examples.filter(F.col("split_name") != "train")


def sample_training_rows(
    examples: DataFrame,
    row_count: int,
    max_rows: int,
    num_partitions: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample at most ``max_rows`` of about ``row_count`` examples by hashing ``row_id``.

    The hash also determines each row's partition and its position within that partition. Bootstrap
    sampling depends on both, so a random forest is reproducible on any cluster, and a lost
    partition is recomputed identically.
    """
    row_hash = _sampling_hash(seed)
    candidates = filter_sample_candidates(
        examples, row_count, max_rows, seed
    ).withColumns({"draw": row_hash, "hand": (row_hash % num_partitions).cast("int")})
    position = (
        F.row_number().over(Window.partitionBy("hand").orderBy("draw", "row_id")) - 1
    )
    partitioned = candidates.repartitionById(num_partitions, "hand").withColumn(
        "place", position.cast("long")
    )
    within_limit = F.col("place") * num_partitions + F.col("hand") < max_rows
    return partitioned.filter(within_limit).select(*examples.columns)


def filter_sample_candidates(
    examples: DataFrame, row_count: int, max_rows: int, seed: int = SEED
) -> DataFrame:
    """Return a slightly larger superset of ``sample_training_rows`` without a shuffle."""
    return examples.filter(
        _sampling_hash(seed) / float(2**63) < (1.3 * max_rows + 100) / row_count
    )


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("deal"), "row_id"), 1)


def fold_number(num_folds: int, seed: int = SEED) -> Column:
    """Return a row's 1-based fold. Only ``row_id`` is hashed, so each provider is spread evenly."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), "row_id"), num_folds) + 1
