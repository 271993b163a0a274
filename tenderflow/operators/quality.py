"""Data quality checks for attempts that pass validation but distort fees and features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.outcomes import sum_columns
from tenderflow.operators.fees import add_transaction_fee
from tenderflow.operators.shaping import unpivot_dimensions, where_filled
from tenderflow.schemas import ATTEMPT_COLUMNS, PRICE_KEY


def find_duplicate_attempts(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Return groups of attempts that are identical except for ``row_id``.

    Attempts with a null timestamp or price key are skipped. Each duplicate counts as a retry and
    is charged again; ``excess_fee`` is the total extra cost.
    """
    dedup_cols = [name for name in ATTEMPT_COLUMNS if name != "row_id"]
    duplicates_df = (
        where_filled(attempts, "tmsp", *PRICE_KEY)
        .groupBy(*dedup_cols)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("times_logged"),
        )
        .filter(F.col("times_logged") > 1)
    )
    excess_fee = (F.col("times_logged") - 1) * F.col("transaction_fee")
    return add_transaction_fee(duplicates_df, fees).select(
        "first_row_id",
        "last_row_id",
        "times_logged",
        *dedup_cols,
        excess_fee.alias("excess_fee")
    )


def find_spelling_variants(
    attempts: DataFrame, dimensions: Sequence[str] = ("country", "psp", "card")
) -> DataFrame:
    """Return values that differ from a more frequent one only in case or surrounding spaces.

    All lookups use exact matching, so a provider variant gets no fee and a country or card variant
    gets no flag.
    """
    combination_counts_df = attempts.groupBy(*dimensions).agg(
        F.count("*").alias("attempts")
    )
    value_counts_df = (
        unpivot_dimensions(combination_counts_df, dimensions)
        .groupBy("dimension", "item")
        .agg(*sum_columns("attempts"))
    )
    variant_window = Window.partitionBy("dimension", F.lower(F.trim("item")))
    canonical_spelling = F.first("item").over(
        variant_window.orderBy(F.desc("attempts"), "item")
    )
    return value_counts_df.withColumn("usual_spelling", canonical_spelling).filter(
        "item != usual_spelling"
    )
