"""Price attempts using the provider fee schedule."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow import schemas
from tenderflow.functions.clock import month_start
from tenderflow.functions.costs import attempt_fee, fail_fees, success_fees, total_fees
from tenderflow.functions.outcomes import count_outcomes, success_rate
from tenderflow.operators.shaping import where_filled
from tenderflow.session import broadcast_if_small

FeeRow = tuple[str, float, float]

# Default fee schedule, as (provider, success fee, failure fee).
DEFAULT_FEES = (
    ("Moneycard", 5.0, 2.0),
    ("Goldcard", 10.0, 5.0),
    ("UK_Card", 3.0, 1.0),
    ("Simplecard", 1.0, 0.5),
)


def create_fee_schedule(
    spark: SparkSession, fees: Sequence[FeeRow] = DEFAULT_FEES
) -> DataFrame:
    """Create a fee schedule DataFrame from ``fees``."""
    arrow_table = pa.table(list(map(list, zip(*fees))), names=schemas.FEES.names)
    return spark.createDataFrame(arrow_table, schemas.FEES)


def add_transaction_fee(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Add ``transaction_fee``, leaving it null if the provider is not in the fee schedule."""
    joined_df = attempts.join(broadcast_if_small(fees), "psp", "left")
    return joined_df.select(*attempts.columns, attempt_fee().alias("transaction_fee"))


def unpriced_attempts(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Return attempts whose provider is null or not in the fee schedule."""
    return attempts.join(broadcast_if_small(fees), "psp", "anti").select(
        *attempts.columns
    )


def compute_overall_metrics(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Return one row with the success percentage and the total and mean fee of priced attempts."""
    per_provider_df = (
        attempts.groupBy("psp").agg(*count_outcomes()).join(fees, "psp", "left")
    )
    priced_count = F.sum(F.when(F.col("success_fee").isNotNull(), F.col("attempts")))
    return per_provider_df.agg(
        F.zeroifnull(F.sum("attempts")).alias("attempts"),
        F.zeroifnull(F.sum("outcomes")).alias("outcomes"),
        (100 * F.try_divide(F.sum("successes"), F.sum("outcomes"))).alias(
            "success_percent"
        ),
        F.zeroifnull(priced_count).alias("priced_attempts"),
        F.zeroifnull(F.sum(total_fees())).alias("total_fee"),
        (F.sum(total_fees()) / priced_count).alias("mean_fee"),
    )


def build_monthly_statement(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Aggregate attempts, successes, paid amounts and fees by month and listed provider."""
    paid_amount = F.zeroifnull(F.sum(F.when(F.col("success") == 1, F.col("amount"))))
    return (
        where_filled(attempts, "tmsp")
        .groupBy(month_start(F.col("tmsp")).alias("month_start"), "psp")
        .agg(*count_outcomes(), paid_amount.alias("paid_amount"))
        .join(fees, "psp")
        .select(
            "month_start",
            "psp",
            "attempts",
            "successes",
            "paid_amount",
            success_rate(),
            success_fees().alias("success_fees"),
            fail_fees().alias("fail_fees"),
            F.try_divide(total_fees(), "successes").alias("fee_per_success"),
        )
    )
