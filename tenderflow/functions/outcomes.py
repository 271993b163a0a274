"""Success counts and rates. A null ``success`` means the attempt's outcome is unknown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_COLUMNS = ("attempts", "outcomes", "successes")


def count_outcomes() -> list[Column]:
    """Return the aggregate expressions that compute ``COUNT_COLUMNS`` for a group of attempts."""
    return [
        F.count("*").alias("attempts"),
        F.count("success").alias("outcomes"),
        F.count_if(F.col("success") == 1).alias("successes"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll counts up to a coarser grain."""
    return [F.sum(column).alias(column) for column in columns]


def success_rate() -> Column:
    """Return ``successes / outcomes``, or null if there are no known outcomes."""
    return F.try_divide("successes", "outcomes").alias("success_rate")
