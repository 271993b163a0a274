"""Build the 13 provider model features for stored attempts and live requests."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.clock import time_features
from tenderflow.functions.statistics import mean, population_std
from tenderflow.operators.fees import add_transaction_fee
from tenderflow.operators.retries import RETRY_GAP, add_retry_features
from tenderflow.operators.shaping import unpivot_columns, where_filled
from tenderflow.session import broadcast_if_small, materialize

# Category levels with an indicator column. All other values map to the all-zero baseline.
CATEGORY_FLAGS = {
    "country_germany": ("country", "Germany"),
    "country_switzerland": ("country", "Switzerland"),
    "card_master": ("card", "Master"),
    "card_visa": ("card", "Visa"),
}

# The model inputs, in training order.
MODEL_FEATURES = (
    "amount",
    "secured_3d",
    "transaction_fee",
    "hour_of_day",
    "day_of_week",
    "retry_count",
    "is_retry",
    "is_first_attempt",
    "time_since_first_attempt",
    *CATEGORY_FLAGS,
)

# The fee is derived from the provider, so it leaks the label and is unavailable at routing time.
FEATURES_WITHOUT_FEE = tuple(
    name for name in MODEL_FEATURES if name != "transaction_fee"
)

# Each feature's moments need seven aggregation buffer fields; whole-stage codegen allows 100.
_FEATURES_PER_SCAN = 13

_MISSING_MASK_COL = "feature_gaps"


def add_attempt_features(
    attempts: DataFrame, fees: DataFrame, retry_gap: timedelta = RETRY_GAP
) -> DataFrame:
    """Add the unscaled ``MODEL_FEATURES``. Filter afterwards, as retries depend on other rows."""
    priced_df = add_transaction_fee(add_retry_features(attempts, retry_gap), fees)
    return priced_df.withColumns(
        time_features(F.col("tmsp")) | _category_flag_columns()
    )


def add_missing_feature_mask(df: DataFrame) -> DataFrame:
    """Add a bitmask with one bit set for each null feature.

    Once the mask is persisted, filtering for complete attempts reads one column instead of 13.
    """
    bit_exprs = (
        f"if({name} IS NULL, {2**i}, 0)" for i, name in enumerate(MODEL_FEATURES)
    )
    return df.withColumn(_MISSING_MASK_COL, F.expr(" | ".join(bit_exprs)))


def filter_complete_features(df: DataFrame) -> DataFrame:
    """Return attempts with no null ``MODEL_FEATURES``; the models do not impute missing values."""
    if _MISSING_MASK_COL in df.columns:
        return df.filter(F.col(_MISSING_MASK_COL) == 0).drop(_MISSING_MASK_COL)
    return where_filled(df, *MODEL_FEATURES)


def filter_incomplete_features(df: DataFrame) -> DataFrame:
    """Return attempts with any null features, listing their names in ``missing_features``."""
    if _MISSING_MASK_COL not in df.columns:
        has_null = " OR ".join(f"{name} IS NULL" for name in MODEL_FEATURES)
        df = add_missing_feature_mask(df.filter(has_null))
    mask = F.col(_MISSING_MASK_COL)
    names = (
        F.when(mask.bitwiseAND(2**i) != 0, name)
        for i, name in enumerate(MODEL_FEATURES)
    )
    incomplete_df = df.filter(mask != 0)
    return incomplete_df.withColumn(
        "missing_features", F.array_compact(F.array(*names))
    ).drop(_MISSING_MASK_COL)


def build_request_features(
    requests: DataFrame,
    fees: DataFrame,
    fee_key: str = "card",
    category_flags: bool = True,
) -> DataFrame:
    """Add the unscaled ``MODEL_FEATURES`` to accepted requests, as doubles in training order.

    ``fee_key`` is the join key for looking up the provider's success fee; unmatched rows get 0.
    It defaults to ``card``, so every real card brand gets 0. Pass ``named_psp`` to use the
    request's optional provider instead. A request is treated as a first attempt unless it has
    retry features. If ``category_flags`` is false, country and card are not encoded.
    """
    fee_lookup_df = fees.select(F.col("psp").alias(fee_key), "success_fee")
    derived_columns = {
        "transaction_fee": F.zeroifnull("success_fee"),
        **time_features(F.col("received_at")),
        **(_category_flag_columns() if category_flags else {}),
    }
    if "is_first_attempt" not in requests.columns:
        derived_columns["is_first_attempt"] = F.lit(1)
    enriched_df = requests.join(
        broadcast_if_small(fee_lookup_df), fee_key, "left"
    ).withColumns(derived_columns)
    passthrough_columns = [
        name for name in requests.columns if name not in MODEL_FEATURES
    ]
    return align_features(enriched_df, MODEL_FEATURES, *passthrough_columns)


def align_features(
    df: DataFrame, features: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns``, then ``features`` in order as doubles; absent ones are 0."""
    feature_exprs = (
        f"double({name if name in df.columns else 0}) AS {name}" for name in features
    )
    return df.selectExpr(*passthrough_columns, *feature_exprs)


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``mean``, population ``std``, min (``low``) and max (``high``) for each feature."""
    aligned_df = align_features(df.select(*features), features)

    def build_moments_struct(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature_name"),
            mean(name).alias("mean"),
            population_std(name).alias("std"),
            F.min(name).alias("low"),
            F.max(name).alias("high"),
        )

    def aggregate_batch(start: int) -> DataFrame:
        names = features[start : start + _FEATURES_PER_SCAN]
        wide_df = aligned_df.agg(
            *(build_moments_struct(name).alias(name) for name in names)
        )
        return wide_df.select(F.inline(F.array(*names)))

    return reduce(
        lambda a, b: a.union(b),
        map(aggregate_batch, range(0, len(features), _FEATURES_PER_SCAN)),
    )


def compute_feature_drift(history_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Measure per-feature drift of ``live_df`` from the training data in ``history_df``."""
    feature_name = F.get(F.lit(list(MODEL_FEATURES)), "column_no").alias("feature_name")
    value_counts_df = (
        unpivot_columns(live_df, MODEL_FEATURES).groupBy("column_no", "value").count()
    )
    baseline_df = materialize(
        feature_moments(history_df, MODEL_FEATURES), "feature-moments"
    )
    is_out_of_range = ~F.col("value").between(F.col("low"), F.col("high"))
    live_stats_df = (
        value_counts_df.select(feature_name, "value", "count")
        .join(baseline_df, "feature_name")
        .groupBy("feature_name")
        .agg(
            (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias(
                "request_mean"
            ),
            F.sum(F.when(is_out_of_range, F.col("count"))).alias("out_of_range"),
        )
    )
    return baseline_df.join(live_stats_df, "feature_name", "left").selectExpr(
        "feature_name",
        "mean AS history_mean",
        "std AS history_std",
        "request_mean",
        "(request_mean - mean) / if(std = 0, 1, std) AS scaled_shift",
        "coalesce(out_of_range, 0) AS out_of_range",
    )


def _category_flag_columns() -> dict[str, Column]:
    return {
        flag: F.col(column).eqNullSafe(level).cast("int")
        for flag, (column, level) in CATEGORY_FLAGS.items()
    }
