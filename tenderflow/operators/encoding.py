"""Build category vocabularies and apply one-hot and label encoding.

Vocabularies are DataFrames rather than driver-side lists. Levels are sorted by code point, so an
encoding does not depend on value frequencies or on the batch being encoded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.operators.shaping import unpivot_dimensions
from tenderflow.session import broadcast_if_small

# Columns that are one-hot encoded for the models.
CATEGORICAL_COLUMNS = ("country", "card")


def build_vocabularies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index the non-null values of ``columns`` from 0, as ``(column_name, level, level_no)``."""
    distinct_df = rows.select(*columns).distinct()
    levels_df = (
        unpivot_dimensions(distinct_df, columns).distinct().toDF("column_name", "level")
    )
    level_window = Window.partitionBy("column_name").orderBy("level")
    return levels_df.withColumn("level_no", F.row_number().over(level_window) - 1)


def with_label(
    rows: DataFrame, vocabularies: DataFrame, column: str, label: str
) -> DataFrame:
    """Label-encode ``column`` into ``label``. Null and unseen values are encoded as null."""
    lookup_df = _get_levels(vocabularies, column).toDF(column, label)
    return rows.join(broadcast_if_small(lookup_df), column, "left")


def with_decoded_label(
    rows: DataFrame, vocabularies: DataFrame, column: str, label: str, decoded: str
) -> DataFrame:
    """Decode the index in ``label`` into ``decoded``, using the vocabulary for ``column``."""
    lookup_df = _get_levels(vocabularies, column).toDF(decoded, label)
    return rows.join(broadcast_if_small(lookup_df), label, "left")


def with_one_hot(
    rows: DataFrame, vocabularies: DataFrame, column: str, flags: str
) -> DataFrame:
    """One-hot encode ``column`` into the array ``flags``, dropping the first level.

    Null and unseen values are encoded as all zeros.
    """
    num_flags = max(_get_levels(vocabularies, column).count() - 1, 0)
    level_index, zero = F.col(flags), F.lit(0)
    one_hot = F.array_insert(F.array_repeat(zero, num_flags - 1), level_index, F.lit(1))
    return with_label(rows, vocabularies, column, flags).withColumn(
        flags,
        F.when(level_index > 0, one_hot).otherwise(F.array_repeat(zero, num_flags)),
    )


def one_hot_encode(
    rows: DataFrame, vocabularies: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add the ``country_flags`` and ``card_flags`` arrays, plus one indicator column per element.

    Return the encoded DataFrame and the names of the indicator columns.
    """
    flag_columns = {}
    for column in CATEGORICAL_COLUMNS:
        rows = with_one_hot(rows, vocabularies, column, f"{column}_flags")
        for level_index in range(1, _get_levels(vocabularies, column).count()):
            flag_columns[f"{column}_{level_index}"] = F.element_at(
                f"{column}_flags", level_index
            )
    return rows.withColumns(flag_columns), list(flag_columns)


def _get_levels(vocabularies: DataFrame, column: str) -> DataFrame:
    return vocabularies.filter(F.col("column_name") == column).select(
        "level", "level_no"
    )
