"""Exact quantiles without sorting or shuffling the column.

Spark's exact ``percentile`` collects every distinct value in one task. Instead, the first scan
builds a log-scale histogram to locate the bin containing each target rank. Each subsequent scan
subdivides only those bins, until they contain a single distinct value. Only bin counts are
shuffled. Amounts in cents take two scans; the 53-bit precision of a double needs at most five.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.operators.shaping import unpivot_columns, where_filled

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# Maps a quantile level and a value count to a position in the sorted values.
QuantilePositionFn = Callable[[Fraction, int], Fraction]

# Bound the size of the histograms collected to the driver, regardless of row count: about 1,200
# bins per order of magnitude in the data, then 16,384 per target rank.
_BINS_PER_LOG_UNIT = 512
_BINS_PER_RANGE = 16_384


def interpolated(level: Fraction, count: int) -> Fraction:
    """Return the 0-based quantile position. Fractional positions are linearly interpolated."""
    return level * (count - 1)


def nearest_rank(level: Fraction, count: int) -> Fraction:
    """Return the 0-based position of the first value whose cumulative share reaches ``level``."""
    return Fraction(max(math.ceil(level * count) - 1, 0))


def compute_exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    levels: Sequence[Fraction],
    position_fn: QuantilePositionFn = interpolated,
) -> dict[int, list[float]]:
    """Compute the quantiles of ``value_col`` at ``levels`` for each group.

    ``group_col`` must be a low-cardinality integer column. Nulls are skipped, and groups with no
    values are omitted.
    """
    values_df = where_filled(df, group_col, value_col).select(
        F.col(group_col).alias("group"), F.col(value_col).cast("double").alias("value")
    )
    log_bin = F.floor(F.log(F.abs("value")) * _BINS_PER_LOG_UNIT)
    positions, searches = {}, {}
    for key, bins in _compute_histograms(
        values_df, "group", F.signum("value"), log_bin
    ).items():
        positions[key] = [
            position_fn(level, int(bins["count"].sum())) for level in levels
        ]
        for rank in {*map(math.floor, positions[key]), *map(math.ceil, positions[key])}:
            searches[key, rank] = _Search.within(bins, key, rank)

    while ranges := sorted(
        {search.bin for search in searches.values() if not search.is_done}
    ):
        refined_histograms = _subdivide_ranges(values_df, ranges)
        for target, search in searches.items():
            if not search.is_done:
                searches[target] = _Search.within(
                    refined_histograms[search.bin], search.bin.group, search.rank
                )

    def interpolate_value(key: int, position: Fraction) -> float:
        lower, upper = (
            searches[key, rank].bin.low
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower + float(position % 1) * (upper - lower)

    return {
        key: [interpolate_value(key, position) for position in group_positions]
        for key, group_positions in positions.items()
    }


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    position_fn: QuantilePositionFn = interpolated,
) -> dict[str, list[float]]:
    """Compute quantiles for several columns using shared scans. All-null columns are omitted."""
    quantiles_by_column = compute_exact_quantiles(
        unpivot_columns(df, columns), "column_no", "value", levels, position_fn
    )
    return {
        columns[column_no]: quantiles
        for column_no, quantiles in quantiles_by_column.items()
    }


def lookup_quantiles(quantiles_by_key: dict, key_col: str) -> Column:
    """Return the quantile array for each row's ``key_col`` value, or null if there is no match."""
    quantiles = F.lit(None).cast("array<double>")
    for key, values in quantiles_by_key.items():
        quantiles = F.when(F.col(key_col) == key, F.lit(values)).otherwise(quantiles)
    return quantiles


class _Bin(NamedTuple):
    """A histogram bin of one group, bounded by its observed min ``low`` and max ``high``."""

    group: int
    low: float
    high: float


class _Search(NamedTuple):
    """Search state for a target value: the bin containing it and its rank within that bin."""

    bin: _Bin
    rank: int

    @classmethod
    def within(cls, bins: pd.DataFrame, group: int, rank: int) -> "_Search":
        index = int(bins["count"].cumsum().searchsorted(rank, side="right"))
        target_bin = _Bin(
            group, float(bins["low"].iloc[index]), float(bins["high"].iloc[index])
        )
        return cls(target_bin, rank - int(bins["count"].iloc[:index].sum()))

    @property
    def is_done(self) -> bool:
        return not self.bin.low < self.bin.high


def _subdivide_ranges(
    values: DataFrame, ranges: Sequence[_Bin]
) -> dict[_Bin, pd.DataFrame]:
    """Compute a histogram for each range. There are at most two ranges per group and level."""
    range_records = [
        {"range_no": range_no, **bounds._asdict()}
        for range_no, bounds in enumerate(ranges)
    ]
    ranges_df = values.sparkSession.createDataFrame(pa.Table.from_pylist(range_records))
    in_range_df = values.join(F.broadcast(ranges_df), "group").where(
        "value BETWEEN low AND high"
    )
    bin_no = F.expr(f"floor((value - low) / (high - low) * {_BINS_PER_RANGE})")
    return {
        ranges[range_no]: bins
        for range_no, bins in _compute_histograms(
            in_range_df, "range_no", bin_no
        ).items()
    }


def _compute_histograms(
    values: DataFrame, key_col: str, *bin_exprs: Column
) -> dict[int, pd.DataFrame]:
    """Return each key's non-empty bins in ascending order, with ``count``, ``low`` and ``high``."""
    bins_df = values.groupBy(key_col, *bin_exprs).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    sorted_bins = (
        bins_df.select(key_col, "count", "low", "high")
        .toArrow()
        .sort_by("low")
        .to_pandas()
    )
    return {int(key): histogram for key, histogram in sorted_bins.groupby(key_col)}
