"""Retry features.

The models use two independent definitions of a retry:

* ``is_retry`` compares each attempt only with the previous one in a global ordering by country and
  time. An unrelated payment in between hides a retry, and a country's first attempt is compared
  with the last attempt of the previous country.
* ``retry_count`` and ``time_since_first_attempt`` use all earlier attempts with the same price
  key, with no lookback limit.

For retries from the customer's perspective, use ``tenderflow.operators.purchases``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.clock import seconds_between
from tenderflow.functions.outcomes import (
    COUNT_COLUMNS,
    sum_columns,
    count_outcomes,
    success_rate,
)
from tenderflow.operators.ordering import scan_in_order, add_global_row_number
from tenderflow.operators.shaping import where_filled
from tenderflow.schemas import PRICE_KEY, TIME_ORDER

# The maximum gap before a retry, and the retry count from which reports use a single bucket.
RETRY_GAP = timedelta(minutes=1)
RETRY_CAP = 10

HISTORY_ORDER = ("country", *TIME_ORDER)


def sort_by_country_and_time(attempts: DataFrame) -> DataFrame:
    """Sort attempts by country and time, nulls last, and add a 1-based ``sort_position``."""
    numbered_df = add_global_row_number(attempts, HISTORY_ORDER, "sort_position")
    return numbered_df.sortWithinPartitions("sort_position")


def add_retry_flags(attempts: DataFrame, gap: timedelta = RETRY_GAP) -> DataFrame:
    """Add ``is_retry``, its same-country variant, and the previous attempt's ID and time gap."""
    scanned_df = scan_in_order(
        attempts, HISTORY_ORDER, previous=[*HISTORY_ORDER, "amount"]
    )
    same_country = (F.col("country") == F.col("previous.country")).eqNullSafe(True)
    flags = {
        "previous_row_id": F.col("previous.row_id"),
        "gap_seconds": seconds_between(F.col("previous.tmsp"), F.col("tmsp")),
        "is_retry": _is_retry_of_previous(gap),
        "is_retry_in_country": _is_retry_of_previous(gap) & same_country,
    }
    return scanned_df.withColumns(flags).drop("previous")


def add_retry_features(attempts: DataFrame, gap: timedelta = RETRY_GAP) -> DataFrame:
    """Add ``retry_count``, ``is_retry``, ``is_first_attempt`` and ``time_since_first_attempt``.

    Each range slice of ``HISTORY_ORDER`` holds consecutive attempts of each price key, so all four
    need only one shuffle. The count and elapsed time are null if any price key column is null.
    """
    return add_weighted_retry_features(add_unit_weights(attempts), gap)


def add_unit_weights(attempts: DataFrame) -> DataFrame:
    """Add ``attempts`` and ``first_tmsp`` so that each row represents a single attempt."""
    return attempts.withColumns(
        {"attempts": F.lit(1).cast("long"), "first_tmsp": F.col("tmsp")}
    )


def add_weighted_retry_features(df: DataFrame, gap: timedelta = RETRY_GAP) -> DataFrame:
    """Add retry features to rows pre-aggregated into an ``attempts`` count and ``first_tmsp``."""
    scanned_df = scan_in_order(
        df,
        HISTORY_ORDER,
        previous=["tmsp", "amount"],
        group=PRICE_KEY,
        running={"attempts": F.sum, "first_tmsp": F.min},
    )
    has_price_key = F.col("amount").isNotNull() & F.col("country").isNotNull()
    retry_count = F.when(has_price_key, F.col("attempts") - 1)
    elapsed = seconds_between(F.col("first_tmsp"), F.col("tmsp"))
    features = {
        "retry_count": retry_count,
        "is_retry": _is_retry_of_previous(gap),
        "is_first_attempt": _is_first_attempt(retry_count),
        "time_since_first_attempt": F.when(has_price_key, elapsed),
    }
    return scanned_df.withColumns(features).drop("previous", "attempts", "first_tmsp")


def cap_retry_count(retry_count: Column, cap: int = RETRY_CAP) -> Column:
    """Limit the retry count to ``cap``. Unlike ``least``, this preserves nulls."""
    return F.when(retry_count > cap, cap).otherwise(retry_count)


def compute_success_by_retry_count(
    attempts: DataFrame, cap: int = RETRY_CAP
) -> DataFrame:
    """Compute outcomes and success rate per capped retry count, ``overall`` and per ``provider``.

    Only the first ``cap`` attempts per price key need a row number, and Spark applies that limit
    in each task before the shuffle. The last bucket is the total minus the numbered attempts.
    """
    attempts = where_filled(attempts, *PRICE_KEY)
    price_window = Window.partitionBy(*PRICE_KEY).orderBy(
        *map(F.asc_nulls_last, TIME_ORDER)
    )
    numbered_counts_df = (
        attempts.withColumn("attempt_no", F.row_number().over(price_window))
        .filter(F.col("attempt_no") <= cap)
        .groupBy("psp", "attempt_no")
        .agg(*count_outcomes())
    )
    sign_by_bucket = F.create_map(
        F.col("attempt_no") - 1, F.lit(1), F.lit(cap), F.lit(-1)
    )
    adjustments_df = numbered_counts_df.select(
        "*", F.explode(sign_by_bucket).alias("retry_count", "sign")
    ).select(
        "psp",
        "retry_count",
        *((F.col("sign") * F.col(name)).alias(name) for name in COUNT_COLUMNS),
    )
    totals_df = attempts.groupBy("psp").agg(*count_outcomes())
    breakdown = F.when(F.grouping("psp") == 1, "overall").otherwise("provider")
    return (
        totals_df.withColumn("retry_count", F.lit(cap).cast("long"))
        .unionByName(adjustments_df)
        .groupingSets([["retry_count"], ["psp", "retry_count"]], "psp", "retry_count")
        .agg(breakdown.alias("breakdown"), *sum_columns(*COUNT_COLUMNS))
        .filter(F.col("attempts") > 0)
        .filter((F.col("breakdown") == "overall") | F.col("psp").isNotNull())
        .select(
            "breakdown",
            "psp",
            "retry_count",
            F.col("outcomes").alias("retry_frequency"),
            success_rate(),
        )
    )


def to_price_history(attempts: DataFrame) -> DataFrame:
    """Convert each attempt with a non-null price key into a partial aggregate of its history.

    A partial aggregate holds an ``attempts`` count, their ``first_tmsp`` and the ``last`` attempt
    with a timestamp. Partials can be merged in any order, so streams can keep one per price key.
    """
    last_attempt = F.when(F.col("tmsp").isNotNull(), F.struct(*TIME_ORDER, "success"))
    return where_filled(attempts, *PRICE_KEY).select(
        *PRICE_KEY,
        F.lit(1).cast("long").alias("attempts"),
        F.col("tmsp").alias("first_tmsp"),
        last_attempt.alias("last"),
    )


def merge_price_history(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial aggregates into one row per price key and ``extra_keys`` combination."""
    return history.groupBy(*PRICE_KEY, *extra_keys).agg(
        *sum_columns("attempts"),
        F.min("first_tmsp").alias("first_tmsp"),
        F.max("last").alias("last"),
    )


def add_retry_features_as_of(
    requests: DataFrame, history: DataFrame, gap: timedelta = RETRY_GAP
) -> DataFrame:
    """Add point-in-time retry features to each request, using the history before its arrival.

    ``history`` holds partial aggregates from ``to_price_history``; each counts only if it ends
    strictly before ``received_at``. Requests and history are unioned and scanned in time order,
    which avoids joining each request to every attempt with its price key.
    """
    history_events_df = where_filled(history, "last").selectExpr(
        "*", "last.tmsp AS moment", "last.row_id AS piece_id", "last.tmsp AS last_tmsp"
    )
    request_events_df = requests.withColumn("moment", F.col("received_at"))
    # History rows have no request_id and nulls sort last, so requests sort first on timestamp ties.
    scanned_df = scan_in_order(
        request_events_df.unionByName(history_events_df, allowMissingColumns=True),
        [*PRICE_KEY, "moment", "request_id", "piece_id"],
        group=PRICE_KEY,
        # Max over a struct needs a sort, which Spark prunes if the caller drops previous_row_id.
        running={
            "attempts": F.sum,
            "first_tmsp": F.min,
            "last_tmsp": F.max,
            "last": F.max,
        },
    )
    retry_count = F.zeroifnull("attempts")
    elapsed = seconds_between(F.col("first_tmsp"), F.col("received_at"))
    return where_filled(scanned_df, "request_id").select(
        *requests.columns,
        retry_count.alias("retry_count"),
        _is_first_attempt(retry_count).alias("is_first_attempt"),
        F.zeroifnull(elapsed).alias("time_since_first_attempt"),
        F.col("last.row_id").alias("previous_row_id"),
        (F.col("received_at") - F.col("last_tmsp") <= gap)
        .eqNullSafe(True)
        .alias("is_retry"),
    )


def _is_retry_of_previous(gap: timedelta) -> Column:
    same_amount = F.col("amount") == F.col("previous.amount")
    return (same_amount & (F.col("tmsp") - F.col("previous.tmsp") <= gap)).eqNullSafe(
        True
    )


def _is_first_attempt(retry_count: Column) -> Column:
    return retry_count.eqNullSafe(0).cast("int")
