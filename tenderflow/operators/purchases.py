"""Sessionize attempts into purchases: same-price attempts, each within the retry gap of the last.

Unlike ``is_retry``, a purchase is not interrupted by interleaved payments from other customers.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.clock import seconds_between
from tenderflow.functions.outcomes import sum_columns
from tenderflow.operators.fees import add_transaction_fee
from tenderflow.operators.ordering import SLICE_COL, RangeSlicer, scan_in_order
from tenderflow.operators.retries import RETRY_CAP, RETRY_GAP
from tenderflow.operators.shaping import where_filled
from tenderflow.schemas import PRICE_KEY, TIME_ORDER
from tenderflow.session import materialize


def sessionize_purchases(
    attempts: DataFrame, fees: DataFrame | None = None, gap: timedelta = RETRY_GAP
) -> DataFrame:
    """Return one row per purchase. ``paid_on_attempt`` is 1-based, or null if none succeeded.

    ``total_fee`` sums the attempts' fees from ``fees``. Attempts are sessionized within evenly
    sized range slices. Only the first and last partial purchase of a slice can continue in an
    adjacent slice, so only those are shuffled again, regardless of price key skew.
    """
    slicer = RangeSlicer(attempts, [*PRICE_KEY, *TIME_ORDER])
    labeled_df = slicer.label(where_filled(attempts, "tmsp", *PRICE_KEY))
    fee = F.lit(0.0)
    if fees is not None:
        labeled_df = add_transaction_fee(labeled_df, fees)
        fee = F.zeroifnull("transaction_fee")
    single_attempts_df = slicer.spread(labeled_df).select(
        SLICE_COL,
        *PRICE_KEY,
        F.col("row_id").alias("first_row_id"),
        F.col("tmsp").alias("started_at"),
        F.col("tmsp").alias("ended_at"),
        F.lit(1).cast("long").alias("attempts"),
        F.when(F.col("success") == 1, 1).alias("paid_on_attempt"),
        F.col("psp").alias("first_psp"),
        F.col("psp").alias("last_psp"),
        fee.alias("total_fee"),
    )

    def touches_boundary(slice_offset: int) -> Column:
        boundary = slicer.last_row([*PRICE_KEY, "tmsp"], slice_offset)
        is_within_gap = (F.col("started_at") - boundary["tmsp"] <= gap) & (
            boundary["tmsp"] <= F.col("ended_at")
        )
        return is_within_gap & (boundary.dropFields("tmsp") == F.struct(*PRICE_KEY))

    is_at_boundary = (touches_boundary(1) | touches_boundary(0)).eqNullSafe(True)
    partials_df = _merge_partial_purchases(
        single_attempts_df, [*PRICE_KEY, SLICE_COL], gap
    ).withColumn("at_edge", is_at_boundary)
    partials_df = materialize(partials_df.drop(SLICE_COL), "purchase-pieces")
    # Partitioning by country satisfies both the window and the aggregation, unlike partitioning
    # by the floating-point amount.
    merged_df = _merge_partial_purchases(
        partials_df.filter("at_edge").repartition("country"), PRICE_KEY, gap
    )
    return partials_df.filter("NOT at_edge").drop("at_edge").unionByName(merged_df)


def add_purchase_no(
    intervals: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Add ``purchase_no``, shared by intervals that overlap or are at most ``gap`` apart.

    An interval runs from ``started_at`` to ``ended_at``. ``order_cols`` must begin with
    ``started_at``.
    """
    start_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    max_previous_end = F.max("ended_at").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = start_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn(
            "after_pause", F.col("started_at") - max_previous_end > gap
        )
        .withColumn("purchase_no", F.count_if("after_pause").over(cumulative_window))
        .drop("after_pause")
    )


def _merge_partial_purchases(
    partials: DataFrame, partition_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    order_cols = ["started_at", "first_row_id"]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offset_df = partials.withColumn(
        "offset", F.zeroifnull(F.sum("attempts").over(preceding_window))
    )
    first_paid_attempt = F.min(F.col("offset") + F.col("paid_on_attempt")) - F.min(
        "offset"
    )
    return (
        add_purchase_no(with_offset_df, partition_cols, order_cols, gap)
        .groupBy(*partition_cols, "purchase_no")
        .agg(
            F.min_by("first_row_id", "offset").alias("first_row_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            first_paid_attempt.alias("paid_on_attempt"),
            F.min_by("first_psp", "offset").alias("first_psp"),
            F.max_by("last_psp", "offset").alias("last_psp"),
            *sum_columns("attempts", "total_fee"),
        )
        .drop("purchase_no")
    )


def build_retry_funnel(purchases: DataFrame, cap: int = RETRY_CAP) -> DataFrame:
    """Count the paid, retried and abandoned attempts for each retry number.

    Attempts after a purchase's first success are ignored. Retry numbers at or above ``cap`` share
    one bucket.
    """
    last_retry_no = F.coalesce("paid_on_attempt", "attempts") - 1
    final_outcomes_df = purchases.groupBy(
        F.least(last_retry_no, F.lit(cap)).cast("int").alias("last_no")
    ).agg(
        F.count("*").alias("purchases"),
        F.count("paid_on_attempt").alias("paid"),
        F.sum(F.greatest(last_retry_no - cap, F.lit(0))).alias("pooled_retries"),
    )
    is_last_step = F.col("retry_no") == F.col("last_no")
    unpaid = F.col("purchases") - F.col("paid")
    retried = F.when(is_last_step, F.col("pooled_retries")).otherwise(
        F.col("purchases")
    )
    steps_df = (
        final_outcomes_df.withColumn(
            "retry_no", F.explode(F.sequence(F.lit(0), "last_no"))
        )
        .groupBy("retry_no")
        .agg(
            F.sum(F.when(is_last_step, F.col("paid")).otherwise(0)).alias("paid"),
            F.sum(retried).alias("retried"),
            F.sum(F.when(is_last_step, unpaid).otherwise(0)).alias("given_up"),
        )
    )
    # Unpartitioned windows are safe here because at most cap + 1 rows remain.
    cumulative_paid = F.sum("paid").over(Window.orderBy("retry_no"))
    total_purchases = F.sum(F.col("paid") + F.col("given_up")).over(
        Window.partitionBy()
    )
    return steps_df.select(
        "retry_no",
        (F.col("paid") + F.col("retried") + F.col("given_up")).alias("attempts"),
        "paid",
        "retried",
        "given_up",
        (cumulative_paid / total_purchases).alias("cumulative_paid_share"),
    )


def summarize_provider_switches(
    attempts: DataFrame, gap: timedelta = RETRY_GAP
) -> DataFrame:
    """Return retry count, success rate and mean gap per (failed provider, next provider) pair."""
    return (
        _find_successors_within_gap(attempts, PRICE_KEY, ["psp", "success"], gap)
        .filter(F.col("previous.success") == 0)
        .transform(where_filled, "previous.psp", "psp")
        .groupBy(F.col("previous.psp").alias("from_psp"), F.col("psp").alias("to_psp"))
        .agg(
            F.count("*").alias("retries"),
            F.avg("success").alias("success_rate"),
            F.avg("gap_seconds").alias("mean_gap_seconds"),
        )
    )


def find_double_charges(attempts: DataFrame, gap: timedelta = RETRY_GAP) -> DataFrame:
    """Return successes that follow another with the same price key and card within ``gap``."""
    successful_df = attempts.filter(F.col("success") == 1)
    return _find_successors_within_gap(
        successful_df, [*PRICE_KEY, "card"], ["psp"], gap
    ).select(
        "row_id",
        F.col("previous.row_id").alias("earlier_row_id"),
        "amount",
        "gap_seconds",
        (F.col("psp") == F.col("previous.psp")).eqNullSafe(True).alias("same_provider"),
    )


def match_requests_to_attempts(
    requests: DataFrame, attempts: DataFrame, gap: timedelta = RETRY_GAP
) -> DataFrame:
    """Match each request to the first attempt with its price key at most ``gap`` after arrival.

    The tables share no ID, so this forward as-of join is a best-effort match. Their union is
    scanned in reverse time order, where the running minimum is the next attempt.
    """
    attempt = F.struct(*TIME_ORDER, "psp", "success").alias("attempt")
    attempt_events_df = where_filled(attempts, "tmsp").select(
        *PRICE_KEY, *TIME_ORDER, attempt
    )
    request_events_df = requests.select(
        *PRICE_KEY, F.col("received_at").alias("tmsp"), "request_id"
    )
    # Attempts have no request_id and nulls sort last, so requests sort first on timestamp ties.
    scanned_df = scan_in_order(
        request_events_df.unionByName(attempt_events_df, allowMissingColumns=True),
        [*PRICE_KEY, "tmsp", "request_id", "row_id"],
        group=PRICE_KEY,
        running={"attempt": F.min},
        reverse=True,
    ).withColumnRenamed("tmsp", "received_at")
    is_within_gap = F.col("attempt.tmsp") - F.col("received_at") <= gap
    return (
        where_filled(scanned_df, "request_id")
        .select(
            "request_id",
            "received_at",
            F.when(is_within_gap, F.col("attempt")).alias("attempt"),
        )
        .select(
            "request_id",
            "attempt.row_id",
            seconds_between(F.col("received_at"), F.col("attempt.tmsp")).alias(
                "wait_seconds"
            ),
            "attempt.psp",
            "attempt.success",
        )
    )


def _find_successors_within_gap(
    attempts: DataFrame,
    group_cols: Sequence[str],
    lag_cols: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Return attempts within ``gap`` of their group's ``previous`` one, adding ``gap_seconds``."""
    order_cols = [*group_cols, *TIME_ORDER]
    scanned_df = scan_in_order(attempts, order_cols, previous=[*order_cols, *lag_cols])
    for name in group_cols:
        scanned_df = scanned_df.filter(F.col(name) == F.col("previous")[name])
    previous_ts = F.col("previous.tmsp")
    current_ts = F.col("tmsp")
    within_gap_df = scanned_df.filter(current_ts - previous_ts <= gap)
    return within_gap_df.withColumn(
        "gap_seconds", seconds_between(previous_ts, current_ts)
    )
