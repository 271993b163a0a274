"""Feature standardisation using the mean and population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation and operates on vectors, so this
scaler is a ``SQLTransformer`` with the fitted statistics embedded as literals. It supports saving,
loading and streaming like any other pipeline stage, and runs as plain column arithmetic.
"""

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from tenderflow.operators.features import feature_moments

SCALED_PREFIX = "scaled_"


def fit_scaler(df: DataFrame, features: Sequence[str]) -> SQLTransformer:
    """Fit a stage that adds ``scaled_<feature>`` columns. Constant features are only centred."""
    moments = {row.feature_name: row for row in feature_moments(df, features).collect()}

    def build_scaling_expr(name: str) -> str:
        mean = moments[name].mean or 0.0
        std = moments[name].std or 1.0
        return f"(double(`{name}`) - {mean!r}D) / {std!r}D AS `{SCALED_PREFIX}{name}`"

    return SQLTransformer(
        statement=f"SELECT *, {', '.join(map(build_scaling_expr, features))} FROM __THIS__"
    )


def apply_scaler(df: DataFrame, scaler: SQLTransformer) -> DataFrame:
    """Apply a copy of the scaler for thread safety, as a stage names its temp view by its UID."""
    return SQLTransformer(statement=scaler.getStatement()).transform(df)
