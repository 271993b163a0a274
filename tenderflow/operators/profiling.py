"""Column profiles, summary statistics and correlations for any DataFrame."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tenderflow.functions.statistics import pearson_correlation
from tenderflow.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    lookup_quantiles,
)
from tenderflow.operators.shaping import (
    to_double_array,
    unpivot_columns,
    summarize_columns,
    where_filled,
)


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the position, data type, non-null count and null count of each column."""
    names, types = zip(*df.dtypes)
    non_null_counts = F.array(*map(F.count, names))
    counts_df = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    return counts_df.select(
        "row_count", F.posexplode("filled").alias("index", "filled_count")
    ).select(
        F.get(F.lit(list(names)), "index").alias("column_name"),
        (F.col("index") + 1).alias("column_no"),
        F.get(F.lit(list(types)), "index").alias("data_type"),
        "row_count",
        "filled_count",
        (F.col("row_count") - F.col("filled_count")).alias("null_count"),
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    columns = get_numeric_columns(df)
    quartiles = lookup_quantiles(
        compute_column_quantiles(df, columns, QUARTILES), "column_name"
    )
    summary_df = summarize_columns(
        unpivot_columns(df, columns),
        columns,
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        name="column_name",
    )
    return summary_df.select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        quartiles[0].alias("q1"),
        quartiles[1].alias("median_value"),
        quartiles[2].alias("q3"),
        "max_value",
    )


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation and count of non-null value pairs for each column pair."""
    left_columns, right_columns = zip(*pairs)
    paired_df = df.withColumn("partners", to_double_array(right_columns))
    values_df = unpivot_columns(paired_df, left_columns, F.col("partners")).select(
        "column_no", "value", F.get("partners", "column_no").alias("partner")
    )
    return summarize_columns(
        where_filled(values_df, "value", "partner"),
        [list(pair) for pair in pairs],
        F.count("value").alias("pair_count"),
        pearson_correlation("value", "partner").alias("correlation"),
        name="pair",
    )


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute Pearson correlations for all numeric column pairs, ranked within ``column_a``."""
    upper_triangle_df = compute_correlations(
        df, list(combinations_with_replacement(get_numeric_columns(df), 2))
    )
    symmetric_pairs = F.array_distinct(F.array("pair", F.reverse("pair")))
    matrix_df = upper_triangle_df.withColumn(
        "pair", F.explode(symmetric_pairs)
    ).selectExpr(
        "pair[0] AS column_a",
        "pair[1] AS column_b",
        "pair_count",
        "if(pair[0] = pair[1], round(correlation), correlation) AS correlation",
    )
    rank_window = Window.partitionBy("column_a").orderBy(
        F.desc_nulls_last("correlation"), "column_b"
    )
    return matrix_df.withColumn("partner_rank", F.row_number().over(rank_window))


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Rank ``features`` by their signed Pearson correlation with ``target``."""
    correlations_df = compute_correlations(df, [(name, target) for name in features])
    per_feature_df = correlations_df.selectExpr(
        "pair[0] AS feature_name", "pair_count", "correlation"
    )
    rank_window = Window.orderBy(F.desc_nulls_last("correlation"), "feature_name")
    return per_feature_df.withColumn("feature_rank", F.row_number().over(rank_window))
