"""Route each segment to the provider with the best fee-adjusted historical success rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.clock import month_start
from tenderflow.functions.costs import FEE_WEIGHT, fee_adjusted_score, total_fees
from tenderflow.functions.outcomes import sum_columns, count_outcomes, success_rate
from tenderflow.operators.shaping import where_filled
from tenderflow.session import broadcast_if_small

SEGMENT_COLUMNS = ("country", "card", "secured_3d")

# Minimum number of outcomes a provider needs in a segment to be ranked there.
MIN_OUTCOMES = 30

TRADEOFF_WEIGHTS = (0.0, 0.025, 0.05, 0.1, 0.2, 0.5)

_METRIC_COLUMNS = ("outcomes", "successes", "fees")


def routing_table(
    attempts: DataFrame,
    fees: DataFrame,
    fee_weight: float = FEE_WEIGHT,
    min_outcomes: int = MIN_OUTCOMES,
) -> DataFrame:
    """Rank the providers in each segment by success rate minus weighted mean fee."""
    results_df = _aggregate_provider_results(attempts, fees, SEGMENT_COLUMNS).filter(
        F.col("outcomes") >= min_outcomes
    )
    return _rank_providers(_add_rates(results_df), SEGMENT_COLUMNS, fee_weight).select(
        *SEGMENT_COLUMNS,
        "psp",
        "outcomes",
        "success_rate",
        "mean_fee",
        "score",
        "provider_rank",
    )


def overall_ranking(
    attempts: DataFrame, fees: DataFrame, fee_weight: float = FEE_WEIGHT
) -> DataFrame:
    """Rank the providers in ``fees`` across all segments, with no minimum sample size."""
    return _rank_providers(
        _add_rates(_aggregate_provider_results(attempts, fees, [])), [], fee_weight
    )


def route_by_segment(
    requests: DataFrame, table: DataFrame, overall: DataFrame
) -> DataFrame:
    """Recommend the best provider in each request's segment, falling back to the overall best."""

    def select_top_provider(ranking: DataFrame, *key_cols: str) -> DataFrame:
        choice = F.struct("psp", "score").alias("choice")
        return ranking.filter(F.col("provider_rank") == 1).select(*key_cols, choice)

    choice = F.coalesce("choice", select_top_provider(overall).scalar())
    basis = F.when(F.col("choice").isNotNull(), "segment").otherwise("overall")
    return (
        requests.join(
            broadcast_if_small(select_top_provider(table, *SEGMENT_COLUMNS)),
            list(SEGMENT_COLUMNS),
            "left",
        )
        .select("request_id", choice.alias("choice"), basis.alias("basis"))
        .select(
            "request_id",
            F.col("choice.psp").alias("recommended_psp"),
            "choice.score",
            "basis",
        )
    )


def compute_mix_adjusted_rates(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Compare each provider's success rate with the rate expected from its segment mix.

    Raw rates favour providers that receive traffic from high-success segments. ``advantage`` is
    the observed rate minus the expected rate, and ``standard_error`` is its sampling uncertainty.
    """
    segment_window = Window.partitionBy(*SEGMENT_COLUMNS)
    segment_rate = F.sum("successes").over(segment_window) / F.sum("outcomes").over(
        segment_window
    )
    expected_successes = F.col("outcomes") * F.col("segment_rate")
    variance = expected_successes * (1 - F.col("segment_rate"))
    return (
        _aggregate_provider_results(attempts, fees, SEGMENT_COLUMNS)
        .withColumn("segment_rate", segment_rate)
        .groupBy("psp")
        .agg(
            *sum_columns("outcomes"),
            (F.sum("successes") / F.sum("outcomes")).alias("success_rate"),
            (F.sum(expected_successes) / F.sum("outcomes")).alias("expected_rate"),
            (F.sqrt(F.sum(variance)) / F.sum("outcomes")).alias("standard_error"),
        )
        .withColumn("advantage", F.col("success_rate") - F.col("expected_rate"))
    )


def compute_fee_weight_tradeoff(
    table: DataFrame, weights: Sequence[float] = TRADEOFF_WEIGHTS
) -> DataFrame:
    """Estimate the success rate and mean fee of routing all segments under each fee weight."""
    weighted_df = table.withColumn(
        "fee_weight", F.explode(F.lit([float(w) for w in weights]))
    )
    partition_cols = [*SEGMENT_COLUMNS, "fee_weight"]
    segment_volume = F.sum("outcomes").over(Window.partitionBy(*partition_cols))
    routed_df = _rank_providers(
        weighted_df, partition_cols, F.col("fee_weight")
    ).withColumn("routed", F.when(F.col("provider_rank") == 1, segment_volume))

    def weighted_mean(weight_col: str, metric_col: str) -> Column:
        return F.sum(F.col(weight_col) * F.col(metric_col)) / F.sum(weight_col)

    return routed_df.groupBy("fee_weight").agg(
        F.sum("outcomes").alias("attempts"),
        weighted_mean("routed", "success_rate").alias("expected_success_rate"),
        weighted_mean("routed", "mean_fee").alias("expected_mean_fee"),
        weighted_mean("outcomes", "success_rate").alias("actual_success_rate"),
        weighted_mean("outcomes", "mean_fee").alias("actual_mean_fee"),
    )


def backtest_routing(
    attempts: DataFrame,
    fees: DataFrame,
    fee_weight: float = FEE_WEIGHT,
    min_outcomes: int = MIN_OUTCOMES,
) -> DataFrame:
    """Compare each month's attempts with the subset that used the top provider of prior months.

    The attempts are scanned once; each month's routing table comes from running monthly totals.
    """
    with_month_df = attempts.withColumn("month_start", month_start(F.col("tmsp")))
    monthly_df = _fill_inactive_months(
        _aggregate_provider_results(
            with_month_df, fees, [*SEGMENT_COLUMNS, "month_start"]
        )
    )

    month_window = Window.partitionBy(*SEGMENT_COLUMNS, "psp").orderBy("month_start")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals_df = monthly_df.withColumn(
        "month", F.struct(*_METRIC_COLUMNS)
    ).withColumns(
        {name: F.sum(name).over(preceding_window) for name in _METRIC_COLUMNS}
    )
    prior_totals_df = prior_totals_df.withColumn(
        "is_ranked", F.col("outcomes") >= min_outcomes
    )
    ranked_df = _rank_providers(
        _add_rates(prior_totals_df),
        [*SEGMENT_COLUMNS, "month_start", "is_ranked"],
        fee_weight,
    )

    def build_metrics(prefix: str, condition: Column) -> list[Column]:
        outcomes, successes, cost = (
            F.sum(F.when(condition, F.col("month")[name])) for name in _METRIC_COLUMNS
        )
        return [
            F.zeroifnull(outcomes).alias(f"{prefix}attempts"),
            (successes / outcomes).alias(f"{prefix}success_rate"),
            (cost / outcomes).alias(f"{prefix}mean_fee"),
        ]

    is_top_provider = F.col("is_ranked") & (F.col("provider_rank") == 1)
    return (
        ranked_df.groupBy("month_start")
        .agg(
            *build_metrics("", F.lit(True)), *build_metrics("matched_", is_top_provider)
        )
        .filter(F.col("attempts") > 0)
    )


def _fill_inactive_months(monthly_results: DataFrame) -> DataFrame:
    """Add null-metric rows for a provider's later inactive months so that it is still ranked."""
    month = F.col("month_start")
    next_active_month = F.lead(month).over(
        Window.partitionBy(*SEGMENT_COLUMNS, "psp").orderBy(month)
    )
    with_months_df = monthly_results.withColumns(
        {
            "months": F.collect_set(month).over(Window.partitionBy(*SEGMENT_COLUMNS)),
            "next_used": next_active_month,
        }
    )
    months_to_fill = F.filter(
        "months", lambda m: (m >= month) & ~(m >= F.col("next_used")).eqNullSafe(True)
    )
    return with_months_df.withColumn("later", F.explode(months_to_fill)).select(
        *SEGMENT_COLUMNS,
        "psp",
        F.col("later").alias("month_start"),
        *(
            F.when(F.col("later") == month, F.col(name)).alias(name)
            for name in _METRIC_COLUMNS
        ),
    )


def _aggregate_provider_results(
    attempts: DataFrame, fees: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate outcomes, successes and fees per group for each provider in ``fees``."""
    counts_df = (
        where_filled(attempts, "success", *group_cols)
        .groupBy(*group_cols, "psp")
        .agg(*count_outcomes())
    )
    return (
        counts_df.join(fees, "psp")
        .withColumn("fees", total_fees())
        .select(*group_cols, "psp", *_METRIC_COLUMNS)
    )


def _add_rates(results: DataFrame) -> DataFrame:
    return results.select(
        "*", success_rate(), F.try_divide("fees", "outcomes").alias("mean_fee")
    )


def _rank_providers(
    rates: DataFrame, partition_cols: Sequence[str], fee_weight: float | Column
) -> DataFrame:
    # Round so that scores differing only by floating-point error are treated as ties.
    score = F.round(
        fee_adjusted_score(F.col("success_rate"), F.col("mean_fee"), fee_weight), 9
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(F.desc("score"), "psp")
    scored_df = rates.withColumn("score", score)
    return scored_df.withColumn("provider_rank", F.row_number().over(rank_window))
