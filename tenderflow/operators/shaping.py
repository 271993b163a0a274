"""Generic DataFrame reshaping helpers with no payment-specific logic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the greatest ``order_cols``.

    Partial aggregation deduplicates within each task before the shuffle, so skewed keys are safe.
    """
    value_cols = [name for name in rows.columns if name not in (*key_cols, *order_cols)]
    latest_row = F.max(F.struct(*order_cols, *value_cols)).alias("winner")
    return (
        rows.groupBy(*key_cols)
        .agg(latest_row)
        .select(*key_cols, "winner.*")
        .select(*rows.columns)
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric or boolean ``columns`` into an array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], *id_cols: Column
) -> DataFrame:
    """Unpivot ``columns`` to long format, with a 0-based ``column_no`` and a double ``value``."""
    return rows.select(
        F.posexplode(to_double_array(columns)).alias("column_no", "value"), *id_cols
    )


def summarize_columns(
    unpivoted: DataFrame,
    labels: Sequence,
    *aggregates: Column,
    name: str = "feature_name",
) -> DataFrame:
    """Aggregate ``unpivot_columns`` output into one row per column, including empty columns.

    Each column's label is returned in ``name``. A few aggregates per group stay within whole-stage
    codegen limits, which a single wide row of aggregates would exceed.
    """
    placeholders_df = unpivoted.sparkSession.range(len(labels), numPartitions=1)
    padded_df = unpivoted.unionByName(
        placeholders_df.selectExpr("int(id) AS column_no"), allowMissingColumns=True
    )
    summary_df = padded_df.groupBy("column_no").agg(*aggregates)
    label = F.get(F.lit(list(labels)), "column_no")
    return summary_df.select(label.alias(name), "*").drop("column_no")


def unpivot_dimensions(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot the ``dimensions`` columns into one ``(dimension, item)`` row per non-null value."""
    id_cols = [name for name in rows.columns if name not in dimensions]
    string_df = rows.withColumns(
        {name: F.col(name).cast("string") for name in dimensions}
    )
    return string_df.unpivot(id_cols, list(dimensions), "dimension", "item").dropna(
        subset="item"
    )


def where_filled(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def evaluated_once(rows: DataFrame, *keys: str) -> DataFrame:
    """Block predicate pushdown through the expensive projections of ``rows``.

    A filter pushed below a parsing expression repeats the parse for each column it references.
    Spark never pushes filters through a generator, and a single-row generator is otherwise a no-op.
    The ``keys`` bypass the generator so that Spark preserves any partitioning on them.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.select(*keys, F.inline(F.array(F.struct(*value_cols))))
