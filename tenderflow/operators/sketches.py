"""Approximate aggregates from fixed-size sketches, avoiding the extra scans of exact results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.outcomes import sum_columns
from tenderflow.operators.shaping import (
    unpivot_columns,
    summarize_columns,
    where_filled,
)
from tenderflow.schemas import PRICE_KEY

# Quantile estimates have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 4000

# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_amount_quartiles(
    attempts: DataFrame, accuracy: int = RANK_ACCURACY
) -> DataFrame:
    """Estimate amount quartiles per provider and outcome."""
    percentiles = [25, 50, 75]
    estimates = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(percentiles), "estimates")
    return (
        where_filled(attempts, "psp", "success", "amount")
        .groupBy("psp", "success")
        .agg(F.count("*").alias("attempts"), estimates.alias("estimates"))
        .select(
            "*",
            F.explode(estimates_by_percentile).alias(
                "percent_level", "amount_estimate"
            ),
        )
        .select("psp", "success", "percent_level", "attempts", "amount_estimate")
    )


def estimate_feature_medians(
    df: DataFrame, features: Sequence[str], accuracy: int = RANK_ACCURACY
) -> DataFrame:
    """Estimate the median of each feature in a single pass."""
    return summarize_columns(
        unpivot_columns(df, features),
        features,
        F.count("value").alias("value_count"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_estimate"),
    )


def estimate_distinct_prices(
    attempts: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Estimate distinct price keys per day, per month and overall by merging daily HLL sketches."""
    price_hash = F.xxhash64("country", _normalize_negative_zero("amount"))
    daily_df = (
        where_filled(attempts, "tmsp", *PRICE_KEY)
        .groupBy(F.col("tmsp").cast("date").alias("date"))
        .agg(
            F.count("*").alias("attempts"),
            F.hll_sketch_agg(price_hash, lg_config_k).alias("sketch"),
        )
        .withColumns({"day": F.col("date"), "month": F.trunc("date", "month")})
    )
    rollup_df = daily_df.rollup("month", "day").agg(
        F.min("date").alias("first_date"),
        *sum_columns("attempts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    grain = F.when(F.col("day").isNotNull(), "day").when(
        F.col("month").isNotNull(), "month"
    )
    return rollup_df.select(
        grain.otherwise("all").alias("grain"),
        F.coalesce("day", "month", "first_date").alias("period_start"),
        "attempts",
        "distinct_estimate",
    )


def find_frequent_prices(attempts: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return the price keys that account for more than ``min_share`` of the attempts.

    A frequent-items sketch yields at most ``1 / min_share`` candidates, with no false negatives.
    A second scan counts the candidates and groups all other keys together to keep the shuffle small.
    """
    prices_df = where_filled(attempts, *PRICE_KEY).withColumn(
        "amount", _normalize_negative_zero("amount")
    )
    freq_items_df = prices_df.select(F.struct(*PRICE_KEY).alias("price")).freqItems(
        ["price"], min_share
    )
    candidates_df = freq_items_df.select(
        F.explode("price_freqItems").alias("candidate")
    )
    counts_df = (
        prices_df.join(
            F.broadcast(candidates_df.select("candidate", "candidate.*")),
            list(PRICE_KEY),
            "left",
        )
        .groupBy("candidate")
        .count()
    )
    with_total_df = counts_df.agg(
        F.sum("count").alias("total"), F.collect_list(F.struct("*")).alias("counts")
    ).select("total", F.inline("counts"))
    return (
        where_filled(with_total_df, "candidate")
        .filter(F.col("count") > min_share * F.col("total"))
        .select(
            "candidate.country",
            "candidate.amount",
            F.col("count").alias("attempts_estimate"),
        )
    )


def _normalize_negative_zero(column: str) -> Column:
    """Convert -0.0 to 0.0 by adding 0.0, so that sketches treat them as the same value."""
    return F.col(column) + 0.0
