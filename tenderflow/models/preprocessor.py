"""Preprocessing of raw attempts into eight non-null numeric feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions.statistics import mean, population_std
from tenderflow.operators.features import add_attempt_features
from tenderflow.operators.quantiles import compute_column_quantiles
from tenderflow.operators.shaping import unpivot_columns, summarize_columns

# Scaled features are median-imputed and standardised; the others have nulls replaced with 0.
SCALED_FEATURES = (
    "amount",
    "transaction_fee",
    "retry_count",
    "time_since_first_attempt",
)
ZERO_FILLED_FEATURES = ("is_retry", "is_first_attempt", "hour_of_day", "day_of_week")


def compute_imputation_statistics(features: DataFrame) -> DataFrame:
    """Compute each scaled feature's exact median and post-imputation mean and standard deviation.

    ``features`` is scanned several times, so pass a materialised table rather than a long plan.
    """
    quantiles = compute_column_quantiles(features, SCALED_FEATURES, [Fraction(1, 2)])
    medians = F.lit(
        [quantiles[name][0] if name in quantiles else 0.0 for name in SCALED_FEATURES]
    )
    median = F.get(medians, "column_no")
    imputed_df = unpivot_columns(features, SCALED_FEATURES).withColumn(
        "filled", F.coalesce("value", median)
    )
    return summarize_columns(
        imputed_df,
        SCALED_FEATURES,
        (F.count("filled") - F.count("value")).alias("null_count"),
        median.alias("median_value"),
        mean("filled").alias("mean_value"),
        population_std("filled").alias("std_value"),
    )


@dataclass(frozen=True)
class Preprocessor:
    """Preprocesses attempts using a fee schedule and ``compute_imputation_statistics`` output."""

    fees: DataFrame
    statistics: DataFrame

    def save(self, path: str) -> None:
        self.fees.write.parquet(f"{path}/fees")
        self.statistics.write.parquet(f"{path}/statistics")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        return cls(
            spark.read.parquet(f"{path}/fees"), spark.read.parquet(f"{path}/statistics")
        )

    def transform(
        self, attempts: DataFrame, passthrough_cols: Sequence[str] = ("row_id",)
    ) -> DataFrame:
        """Derive features using only this batch of ``attempts``, then impute and scale them."""
        return self.fill_and_scale(
            add_attempt_features(attempts, self.fees), passthrough_cols
        )

    def fill_and_scale(
        self, features: DataFrame, passthrough_cols: Sequence[str] = ("row_id",)
    ) -> DataFrame:
        """Impute and scale derived features, returning all eight after ``passthrough_cols``."""
        stats = {
            row.feature_name: row for row in self.statistics.take(len(SCALED_FEATURES))
        }

        def impute(name: str, default: float) -> Column:
            return F.coalesce(F.col(name).cast("double"), F.lit(default))

        def standardize(name: str) -> Column:
            centred = impute(name, stats[name].median_value) - (
                stats[name].mean_value or 0.0
            )
            return centred / (stats[name].std_value or 1.0)

        return features.select(
            *passthrough_cols,
            *(standardize(name).alias(name) for name in SCALED_FEATURES),
            *(impute(name, 0.0).alias(name) for name in ZERO_FILLED_FEATURES),
        )
