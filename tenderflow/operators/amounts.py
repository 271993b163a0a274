"""Payment amount distribution statistics for histograms and box plots."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    lookup_quantiles,
)
from tenderflow.operators.shaping import where_filled

# Histogram bins, points on the density curve, and whisker length in interquartile ranges.
HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5

_MIN_DENSITY = 1e-12
# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_OUTCOMES = (0, 1)


@dataclass(frozen=True)
class AmountSpread:
    """Count, min, max and sample standard deviation of amounts, used for histograms and density."""

    attempts: DataFrame
    count: int
    low: float
    high: float
    std: float

    @classmethod
    def measure(cls, attempts: DataFrame) -> "AmountSpread":
        attempts = where_filled(attempts, "amount")
        agg_exprs = (
            F.count("*"),
            F.min("amount"),
            F.max("amount"),
            F.stddev_samp("amount"),
        )
        return cls(attempts, *attempts.agg(*map(F.zeroifnull, agg_exprs)).first())

    def histogram(self, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count attempts per equal-width bin, including empty bins. The last bin holds the max."""
        padding = 0.5 if self.low == self.high else 0.0
        low = self.low - padding
        span = self.high + padding - low

        bin_index = F.least(
            F.floor(num_bins * (F.col("amount") - low) / span), F.lit(num_bins - 1)
        )
        counts_df = self.attempts.groupBy(bin_index.alias("id")).count()
        return self._numbered(num_bins if self.count else 0, counts_df).select(
            F.col("id").cast("int").alias("bin_no"),
            (low + F.col("id") * span / num_bins).alias("bin_start"),
            (low + (F.col("id") + 1) * span / num_bins).alias("bin_end"),
            F.zeroifnull("count").alias("attempts"),
        )

    def density(
        self, num_points: int = DENSITY_POINTS, num_bins: int = HISTOGRAM_BINS
    ) -> DataFrame:
        """Estimate the Gaussian kernel density (Scott's rule), raw and scaled to histogram counts.

        Amounts are pre-aggregated, and each distinct amount is evaluated only at grid points within
        the kernel cutoff. The result is empty if there are fewer than two distinct amounts.
        """
        span = self.high - self.low
        bandwidth = self.std * self.count**-0.2 if span else 1.0
        step = span / (num_points - 1) or 1.0
        grid_amount = self.low + F.col("id") * span / (num_points - 1)

        center = F.round((F.col("amount") - self.low) / step).cast("long")
        radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)
        grid_indices = F.sequence(
            F.greatest(center - radius, F.lit(0)),
            F.least(center + radius, F.lit(num_points - 1)),
        )
        distance = (grid_amount - F.col("amount")) / bandwidth
        weights_df = (
            self.attempts.groupBy("amount")
            .count()
            .withColumn("id", F.explode(grid_indices))
            .groupBy("id")
            .agg(
                F.sum(F.col("count") * F.exp(-distance * distance / 2)).alias("weight")
            )
        )

        raw_density = F.col("weight") / (
            max(self.count, 1) * bandwidth * math.sqrt(2 * math.pi)
        )
        density = F.when(raw_density >= _MIN_DENSITY, raw_density).otherwise(0.0)
        return self._numbered(num_points if span else 0, weights_df).select(
            F.col("id").cast("int").alias("point_no"),
            grid_amount.alias("amount_at"),
            density.alias("density"),
            (density * self.count * span / num_bins).alias("scaled_density"),
        )

    def _numbered(self, size: int, values_df: DataFrame) -> DataFrame:
        """Return one row per ``id`` in ``range(size)``, left-joined to ``values_df``."""
        return self.attempts.sparkSession.range(size, numPartitions=1).join(
            values_df, "id", "left"
        )


@dataclass(frozen=True)
class AmountBoxes:
    """Attempts with an outcome and an amount, annotated with per-outcome quartiles and fences."""

    attempts: DataFrame

    @classmethod
    def measure(cls, attempts: DataFrame) -> "AmountBoxes":
        attempts = where_filled(attempts, "amount").filter(
            F.col("success").isin(*_OUTCOMES)
        )
        quartiles = compute_exact_quantiles(attempts, "success", "amount", QUARTILES)
        q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
        fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
        stat_columns = {
            "q1": q1,
            "median_amount": median,
            "q3": q3,
            "low_fence": q1 - fence_offset,
            "high_fence": q3 + fence_offset,
        }
        enriched_df = attempts.withColumn(
            "quartiles", lookup_quantiles(quartiles, "success")
        )
        return cls(enriched_df.withColumns(stat_columns))

    def statistics(self) -> DataFrame:
        """Return quartiles, whiskers and low and high outlier counts per outcome."""
        amount = F.col("amount")
        too_low = amount < F.col("low_fence")
        too_high = amount > F.col("high_fence")
        return self.attempts.groupBy("success").agg(
            F.count("*").alias("attempts"),
            *(F.max(name).alias(name) for name in ("q1", "median_amount", "q3")),
            F.least(F.min(F.when(~too_low, amount)), F.max("q1")).alias("low_whisker"),
            F.greatest(F.max(F.when(~too_high, amount)), F.max("q3")).alias(
                "high_whisker"
            ),
            F.count_if(too_low).alias("low_outliers"),
            F.count_if(too_high).alias("high_outliers"),
        )

    def outliers(self) -> DataFrame:
        """Return outlier attempts, each with its ``side`` and the ``fence`` it falls outside."""
        too_low = F.col("amount") < F.col("low_fence")
        return self.attempts.filter(
            too_low | (F.col("amount") > F.col("high_fence"))
        ).select(
            "row_id",
            "success",
            "amount",
            F.when(too_low, "low").otherwise("high").alias("side"),
            F.when(too_low, F.col("low_fence"))
            .otherwise(F.col("high_fence"))
            .alias("fence"),
        )
