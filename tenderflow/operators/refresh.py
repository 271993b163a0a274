"""Incremental refresh of a stored retry feature table.

An update to an attempt's timestamp or price key affects both its old and its new position. It
renumbers the later attempts for both price keys and changes the predecessor of the attempts next
to both positions. Only these rows are shuffled and sorted again; the rest are just scanned. When
much of the table is affected, a full refresh produces the same rows at lower cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.clock import epoch_hour
from tenderflow.operators.key_filter import split_by_keys
from tenderflow.operators.ordering import scan_in_order
from tenderflow.operators.retries import (
    add_unit_weights,
    add_retry_features,
    add_retry_flags,
    add_weighted_retry_features,
)
from tenderflow.operators.updates import (
    PRECEDENCE_COLUMNS,
    apply_updates,
    winning_updates,
    add_precedence_columns,
)
from tenderflow.schemas import PRICE_KEY, TIME_ORDER
from tenderflow.session import broadcast_if_small, materialize, run_concurrently

RETRY_FEATURES = ("is_retry", "retry_count", "time_since_first_attempt")

_COUNT_FEATURES = RETRY_FEATURES[1:]
_TIME_AND_PRICE_COLUMNS = ("tmsp", "country", "amount")
_INPUT_COLUMNS = ("row_id", *_TIME_AND_PRICE_COLUMNS, *PRECEDENCE_COLUMNS)
_COLUMNS = (*_INPUT_COLUMNS, *RETRY_FEATURES)

# An incremental refresh writes or shuffles each affected row three to six times; a full refresh
# shuffles every row once.
_FULL_REFRESH_THRESHOLD = 1 / 3
_IMPACT_SAMPLE_SIZE = 100_000


def build_retry_feature_table(attempts: DataFrame) -> DataFrame:
    """Compute retry features for all attempts, keeping the columns needed for a refresh."""
    return add_precedence_columns(add_retry_features(attempts)).select(*_COLUMNS)


def compute_upsert_rows(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert so that ``stored`` matches a full recompute after ``updates``.

    ``change_kind`` is ``new``, ``changed``, or null for an updated row with unchanged features.
    """
    latest_updates_df = materialize(
        winning_updates(updates.select(*_INPUT_COLUMNS)), "winning-updates"
    )
    stored = stored.select(*_COLUMNS)
    matched_df, unmatched_df = split_by_keys(stored, latest_updates_df, "row_id")
    matched_df = materialize(
        matched_df.withColumn("left", F.struct(*_TIME_AND_PRICE_COLUMNS)),
        "update-targets",
    )
    updated_df = materialize(
        apply_updates(matched_df, latest_updates_df), "updated-attempts"
    )
    marked_updates_df = updated_df.select(*_COLUMNS, F.lit(True).alias("is_updated"))
    current_df = unmatched_df.unionByName(marked_updates_df, allowMissingColumns=True)

    new_positions_df = updated_df.filter("merge_action != 'unchanged'").select(
        *_TIME_AND_PRICE_COLUMNS
    )
    positions_df = new_positions_df.union(
        updated_df.filter("merge_action = 'updated'").select("left.*")
    )
    affected_prices = materialize(
        positions_df.groupBy(*PRICE_KEY).agg(F.min("tmsp").alias("since")),
        "touched-prices",
    )
    affected_hours = materialize(
        positions_df.select(_country_hour_key().alias("hour")).distinct(),
        "touched-hours",
    )
    if _needs_full_refresh(stored, affected_prices, affected_hours):
        return _filter_changed_rows(
            add_retry_features(_prefix_old_features(current_df))
        )

    current_df = current_df.drop("is_updated")
    counts_df, flags_df = run_concurrently(
        stored.sparkSession,
        lambda: _recompute_retry_counts(current_df, affected_prices),
        lambda: _recompute_retry_flags(current_df, affected_hours),
    )
    candidates_df = counts_df.unionByName(flags_df, allowMissingColumns=True)
    candidates_df = candidates_df.unionByName(
        marked_updates_df, allowMissingColumns=True
    )
    merged_df = candidates_df.groupBy(*_COLUMNS).agg(
        *(F.max(name).alias(name) for name in ("counts", "flag", "is_updated"))
    )

    has_price_key = F.isnotnull("amount") & F.isnotnull("country")
    counts = F.when(has_price_key, F.coalesce("counts", F.struct(*_COUNT_FEATURES)))
    merged_df = merged_df.withColumns(
        {"flag": F.coalesce("flag", "is_retry"), "counts": counts}
    )
    return _filter_changed_rows(
        _prefix_old_features(merged_df).selectExpr("*", "flag AS is_retry", "counts.*")
    )


def _prefix_old_features(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({name: f"old_{name}" for name in RETRY_FEATURES})


def _filter_changed_rows(df: DataFrame) -> DataFrame:
    """Keep rows that were updated or whose old and recomputed features differ."""
    has_changed = F.expr(
        " OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in RETRY_FEATURES)
    )
    change_kind = (
        F.when(F.isnull("old_is_retry"), "new")
        .when(has_changed, "changed")
        .alias("change_kind")
    )
    return df.filter(has_changed | F.col("is_updated")).select(
        *_INPUT_COLUMNS, *RETRY_FEATURES, change_kind
    )


def _needs_full_refresh(
    stored: DataFrame, affected_prices: DataFrame, affected_hours: DataFrame
) -> bool:
    """Estimate from a sample whether the share of affected rows exceeds the refresh threshold."""
    sample_df = stored.sample(
        fraction=_IMPACT_SAMPLE_SIZE / max(stored.count(), _IMPACT_SAMPLE_SIZE), seed=0
    )
    sample_size, num_price_affected, num_hour_affected = (
        sample_df.withColumn("hour", _country_hour_key())
        .join(
            affected_prices.withColumn("at_price", F.lit(True)), list(PRICE_KEY), "left"
        )
        .join(affected_hours.withColumn("in_hour", F.lit(True)), "hour", "left")
        .agg(
            F.count("*"),
            F.count_if(F.col("at_price") & ~_is_unaffected()),
            F.count("in_hour"),
        )
        .first()
    )
    return (
        max(num_price_affected, num_hour_affected)
        > _FULL_REFRESH_THRESHOLD * sample_size
    )


def _is_unaffected() -> Column:
    return F.expr("tmsp IS NOT NULL AND (since IS NULL OR tmsp < since)")


def _recompute_retry_counts(
    attempts: DataFrame, affected_prices: DataFrame
) -> DataFrame:
    """Recompute ``counts`` for each affected price key from its earliest affected timestamp on."""
    joined_df = attempts.join(broadcast_if_small(affected_prices), list(PRICE_KEY))
    is_unaffected = _is_unaffected()
    affected_df = add_unit_weights(joined_df.filter(~is_unaffected)).withColumn(
        "is_open", F.lit(True)
    )
    weighted_df = affected_df.unionByName(
        _summarize_unaffected_attempts(joined_df.filter(is_unaffected)),
        allowMissingColumns=True,
    )
    weighted_df = materialize(
        weighted_df.withColumn("stored", F.struct(*_COLUMNS)), "open-attempts"
    )
    recomputed_df = add_weighted_retry_features(weighted_df).filter("is_open")
    return recomputed_df.select("stored.*", F.struct(*_COUNT_FEATURES).alias("counts"))


def _summarize_unaffected_attempts(unaffected: DataFrame) -> DataFrame:
    """Aggregate unaffected attempts into one weighted row per price key, ordered as the latest."""
    return (
        unaffected.groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.min("tmsp").alias("first_tmsp"),
            F.max(F.struct(*TIME_ORDER)).alias("last"),
        )
        .select(*PRICE_KEY, "attempts", "first_tmsp", "last.*")
    )


def _recompute_retry_flags(attempts: DataFrame, affected_hours: DataFrame) -> DataFrame:
    """Recompute ``flag`` for the attempts in each affected country-hour and the attempt after it.

    The last attempt before each such hour is included in the sort as their predecessor. It may be
    much earlier or belong to another country.
    """
    with_hour_df = attempts.withColumn("hour", _country_hour_key())
    sort_key = F.struct(F.isnull("tmsp"), *TIME_ORDER, F.struct(*_COLUMNS).alias("row"))
    hour_bounds_df = with_hour_df.groupBy("hour").agg(
        F.min(sort_key)["row"].alias("first"), F.max(sort_key)["row"].alias("last")
    )
    hours_df = hour_bounds_df.join(
        affected_hours.withColumn("is_touched", F.lit(True)), "hour", "full"
    ).fillna(False)
    hours_df = materialize(
        hours_df.select("hour.*", "is_touched", "first", "last"), "hours"
    )
    hours_df = scan_in_order(
        hours_df, ["country", "hour_no"], previous=["is_touched", "last"]
    )

    boundary_df = hours_df.filter("is_touched != previous.is_touched").selectExpr(
        "if(is_touched, previous.last, first) AS stored", "NOT is_touched AS is_open"
    )
    boundary_df = boundary_df.groupBy("stored").agg(F.max("is_open").alias("is_open"))
    affected_df = with_hour_df.join(broadcast_if_small(affected_hours), "hour", "semi")
    scan_input_df = boundary_df.union(
        affected_df.select(F.struct(*_COLUMNS), F.lit(True))
    )
    scan_input_df = scan_input_df.select(
        "*", *(f"stored.{name}" for name in ("row_id", *_TIME_AND_PRICE_COLUMNS))
    )
    recomputed_df = add_retry_flags(materialize(scan_input_df, "neighbours")).filter(
        "is_open"
    )
    return recomputed_df.select("stored.*", F.col("is_retry").alias("flag"))


def _country_hour_key() -> Column:
    return F.struct("country", epoch_hour("tmsp").alias("hour_no"))
