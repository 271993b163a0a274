"""Aggregate expressions that are exact for constant columns and return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_constant(column: str) -> Column:
    return F.min(column) == F.max(column)


def mean(column: str) -> Column:
    """Return the mean, avoiding floating-point summation error for a constant column."""
    return F.when(_is_constant(column), F.min(column)).otherwise(F.avg(column))


def population_std(column: str) -> Column:
    """Return the population standard deviation, which is exactly 0 for a constant column."""
    return F.when(_is_constant(column), 0.0).otherwise(F.stddev_pop(column))


def pearson_correlation(left: str, right: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    corr = F.try_divide(
        F.covar_pop(left, right), population_std(left) * population_std(right)
    )
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
