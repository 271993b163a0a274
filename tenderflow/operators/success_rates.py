"""Attempt volumes and success rates by payment dimension.

Each report first aggregates attempts to counts at the finest grain, using map-side partial
aggregation. Subtotals, ranks and window functions then operate on those counts.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.clock import time_features
from tenderflow.functions.outcomes import (
    COUNT_COLUMNS,
    sum_columns,
    count_outcomes,
    success_rate,
)
from tenderflow.operators.quantiles import compute_column_quantiles, nearest_rank
from tenderflow.operators.shaping import unpivot_dimensions, where_filled

DIMENSIONS = ("country", "psp", "card", "secured_3d")


def rank_dimension_values(
    attempts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Rank the values of each dimension by success rate and by volume."""
    base_counts = attempts.groupBy(*dimensions).agg(*count_outcomes())
    value_counts = (
        unpivot_dimensions(base_counts, dimensions)
        .groupBy("dimension", "item")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    dimension_window = Window.partitionBy("dimension")
    rate_window = dimension_window.orderBy(F.desc_nulls_last("success_rate"), "item")
    volume_window = dimension_window.orderBy(F.desc("attempts"), "item")
    return value_counts.select(
        "dimension", "item", "attempts", "outcomes", success_rate()
    ).withColumns(
        {
            "rate_rank": F.row_number().over(rate_window),
            "volume_rank": F.row_number().over(volume_window),
        }
    )


def cube(attempts: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Aggregate over all grouping sets of the dimensions, dropping groups with a null key."""
    grouped_names = [F.when(F.grouping(name) == 0, name) for name in dimensions]
    null_key_flags = [
        (F.grouping(name) == 0) & F.col(name).isNull() for name in dimensions
    ]
    grouped_by = F.coalesce(
        F.nullif(F.concat_ws(",", *grouped_names), F.lit("")), F.lit("all")
    )
    return (
        attempts.groupBy(*dimensions)
        .agg(*count_outcomes())
        .cube(*dimensions)
        .agg(
            grouped_by.alias("grouped_by"),
            F.array(*null_key_flags).alias("unknown"),
            *sum_columns(*COUNT_COLUMNS)
        )
        .filter(~F.array_contains("unknown", True))
        .select("grouped_by", *dimensions, "attempts", "outcomes", success_rate())
    )


def aggregate_by_hour_of_week(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Aggregate each provider in ``fees`` over all 168 hours of the week, including empty hours."""
    group_keys = ["psp", "day_of_week", "hour_of_day"]
    counts = (
        where_filled(attempts, "tmsp")
        .withColumns(time_features(F.col("tmsp")))
        .groupBy(*group_keys)
        .agg(*count_outcomes())
    )
    return (
        fees.withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(counts, group_keys, "left")
        .select(*group_keys, "attempts", "outcomes", success_rate())
        .fillna(0, ["attempts", "outcomes"])
    )


def aggregate_by_amount_band(attempts: DataFrame, num_bands: int = 10) -> DataFrame:
    """Aggregate by provider and exact-quantile amount band; equal amounts share a band."""
    amount = F.col("amount")
    probabilities = [Fraction(i, num_bands) for i in range(1, num_bands)]
    boundaries = compute_column_quantiles(
        attempts, ["amount"], probabilities, nearest_rank
    ).get("amount", [])

    band = sum(
        ((amount > boundary).cast("int") for boundary in boundaries), start=F.lit(1)
    )
    return (
        where_filled(attempts, "amount", "psp")
        .groupBy(band.alias("amount_band"), "psp")
        .agg(
            F.count("*").alias("attempts"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            F.avg("success").alias("success_rate"),
        )
    )


def compute_daily_trend(
    attempts: DataFrame, prior_days: int = 7, min_outcomes: int = 10
) -> DataFrame:
    """Compare each provider's daily success rate with its pooled rate over a trailing window.

    A day is flagged as ``collapsed`` if its rate is below half the rate of the preceding
    ``prior_days`` days and both rates are based on at least ``min_outcomes`` outcomes.
    """
    daily_counts = (
        where_filled(attempts, "tmsp", "psp", "success")
        .groupBy("psp", F.col("tmsp").cast("date").alias("attempt_date"))
        .agg(*count_outcomes())
    )
    date_window = Window.partitionBy("psp").orderBy(F.unix_date("attempt_date"))
    trailing_window = date_window.rangeBetween(-prior_days, -1)
    prior_outcomes = F.sum("outcomes").over(trailing_window)
    trend = daily_counts.select(
        "psp",
        "attempt_date",
        "outcomes",
        success_rate(),
        F.zeroifnull(prior_outcomes).alias("prior_outcomes"),
        (F.sum("successes").over(trailing_window) / prior_outcomes).alias(
            "prior_success_rate"
        ),
    )
    has_min_outcomes = F.least("outcomes", "prior_outcomes") >= max(min_outcomes, 1)
    is_below_threshold = F.col("success_rate") < F.col("prior_success_rate") / 2
    return trend.withColumn("collapsed", has_min_outcomes & is_below_threshold)
