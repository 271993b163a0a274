"""Fee expressions for rows that include their provider's ``success_fee`` and ``fail_fee``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Penalty subtracted from the success rate or accuracy per unit of fee.
FEE_WEIGHT = 0.1


def attempt_fee() -> Column:
    """Return an attempt's flat fee. Any outcome other than 1, including null, is a failure."""
    return F.when(F.col("success") == 1, F.col("success_fee")).otherwise(
        F.col("fail_fee")
    )


def success_fees() -> Column:
    """Return the total fee for the ``successes`` in a group of one provider's attempts."""
    return F.col("successes") * F.col("success_fee")


def fail_fees() -> Column:
    """Return the total fee for a group's ``attempts`` that are not counted as successes."""
    return (F.col("attempts") - F.col("successes")) * F.col("fail_fee")


def total_fees() -> Column:
    """Return a group's total fee. Using pre-aggregated counts keeps the fee join small."""
    return success_fees() + fail_fees()


def expected_fee(success_probability: Column) -> Column:
    """Return the expected fee of an attempt with the given success probability."""
    fail_probability = 1 - success_probability
    return success_probability * F.col("success_fee") + fail_probability * F.col(
        "fail_fee"
    )


def fee_adjusted_score(
    rate: Column, fee: Column, weight: float | Column = FEE_WEIGHT
) -> Column:
    """Return a success rate or accuracy minus the weighted fee."""
    return rate - weight * fee
