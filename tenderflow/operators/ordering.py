"""Skew-tolerant window functions for groups too large for one task.

A standard window sends each group to a single task, and one country or price can account for most
attempts. This module range-partitions the table into slices of roughly equal size on the full sort
key. The key ends in a unique id, so even a group or timestamp holding a third of the rows is split.
Windows then run per slice, with state carried in from earlier slices:

* the row preceding a slice is the previous slice's boundary, since boundaries are actual rows;
* running aggregates resume from one carry-in row per group, which aggregates the earlier slices.

The table is shuffled once. Boundaries are chosen by sampling, but results do not depend on them.
``repartitionByRange`` would resample in each branch of the plan. Here the boundaries are literals,
so all branches and retried tasks see the same slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.session import get_shuffle_partitions

SLICE_COL = "slice_no"

# Use one slice per shuffle partition, subject to these limits. Override them per session with
# spark.tenderflow.slices.minRows, .maxRows and .maxCount. The slice count limit takes precedence.
# A task needs about 600 bytes per row to sort and scan its slice without spilling.
MIN_ROWS_PER_SLICE = 5_000
MAX_ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 50_000

# Maps each column name to its running aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
RunningAggregates = Mapping[str, Callable[[str], Column]]

_SLICE_KEY_COL = "slice_key"
_IS_CARRY_IN_COL = "is_opening"
_SAMPLES_PER_SLICE = 200
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class RangeSlicer:
    """Range-partition ``rows`` into balanced slices by ``order_by``, ascending with nulls last.

    ``reverse`` inverts the entire ordering. The constructor counts and samples ``rows``. Only the
    boundaries are collected to the driver: one small row per slice, containing the ``order_by``
    columns and ``extra_columns``.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        extra_columns: Sequence[str] = (),
        reverse: bool = False,
    ):
        fields = []
        for name in order_by:
            fields += [F.isnull(name).alias(f"{name}_is_null"), name]
        self._key = F.struct(
            *fields, *(name for name in extra_columns if name not in order_by)
        )
        self._reverse = reverse

        def get_limit(name: str, default: int) -> int:
            return int(
                rows.sparkSession.conf.get(
                    f"spark.tenderflow.slices.{name}", str(default)
                )
            )

        row_count = rows.count()
        max_slices = get_limit("maxCount", MAX_SLICES)
        num_slices = max(
            get_shuffle_partitions(rows.sparkSession),
            row_count // get_limit("maxRows", MAX_ROWS_PER_SLICE),
        )
        num_slices = min(
            num_slices,
            row_count // get_limit("minRows", MIN_ROWS_PER_SLICE) + 1,
            max_slices,
        )
        sample_size = min(num_slices, max_slices // 10 + 1) * _SAMPLES_PER_SLICE
        sample_df = rows.sample(
            fraction=sample_size / max(row_count, sample_size), seed=0
        )
        keys_df = sample_df.agg(
            F.sort_array(F.collect_list(self._key), asc=not reverse).alias("keys")
        )

        # Serialize boundaries as JSON so one expression can build an array literal of any length.
        is_boundary = (
            f"(i + 1) * {num_slices}L div size(keys) > i * {num_slices}L div size(keys)"
        )
        boundaries_df = keys_df.selectExpr(
            f"explode(filter(keys, (key, i) -> {is_boundary})) AS cut"
        )
        self._cuts = [
            row[0]
            for row in boundaries_df.select(
                F.to_json("cut", _LOSSLESS_JSON_OPTIONS)
            ).collect()
        ][:-1]
        self._cuts_type = keys_df.schema["keys"].dataType.toNullable()

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COL`` by binary search over the boundaries, one tree level per step.

        Do not filter on ``SLICE_COL``: Spark would inline the search into the predicate, doubling
        the expression size at each step.
        """
        key = F.col(_SLICE_KEY_COL)
        slice_index = F.col(SLICE_COL)
        typed_key = self._key.cast(self._cuts_type.elementType)
        rows = rows.withColumns({_SLICE_KEY_COL: typed_key, SLICE_COL: F.lit(0)})
        for level in reversed(range(len(self._cuts).bit_length())):
            stride = 2**level
            pivot = F.get(
                self._literal(self._cuts[stride - 1 :: 2 * stride]), SLICE_COL
            )
            is_after_pivot = key < pivot if self._reverse else key > pivot
            rows = rows.withColumn(
                SLICE_COL, slice_index * 2 + F.when(is_after_pivot, 1).otherwise(0)
            )
        return rows.drop(_SLICE_KEY_COL)

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Shuffle slice *n* to partition *n*.

        Windows and aggregations keyed by ``SLICE_COL`` then need no further shuffle.
        """
        return sliced_df.repartitionById(len(self._cuts) + 1, SLICE_COL)

    def last_row(self, columns: Sequence[str], offset: int) -> Column:
        """Return a struct of ``columns`` from the last row of the slice ``offset`` slices back."""
        boundary = F.get(self._literal(self._cuts), F.col(SLICE_COL) - offset)
        return F.struct(*(boundary[name].alias(name) for name in columns))

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), self._cuts_type, _LOSSLESS_JSON_OPTIONS
        )


def scan_in_order(
    rows: DataFrame,
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
    running: RunningAggregates | None = None,
    group: Sequence[str] = (),
    reverse: bool = False,
) -> DataFrame:
    """Compute lagged values and running aggregates over ``rows`` sorted by ``order_by``.

    ``order_by`` must uniquely identify each row. The order is ascending with nulls last, or the
    opposite if ``reverse`` is set. The ``previous`` columns of the preceding row are added as the
    struct ``previous``. Each ``running`` column is replaced by its cumulative aggregate within
    ``group``. ``rows`` is scanned several times, so pass a materialized table, not a long plan.
    """
    slicer = RangeSlicer(rows, order_by, previous, reverse)
    direction = F.desc_nulls_first if reverse else F.asc_nulls_last
    rows = slicer.label(rows).withColumn(_IS_CARRY_IN_COL, F.lit(False))
    if running:
        rows = rows.unionByName(
            _build_carry_in_rows(rows, group, running), allowMissingColumns=True
        )
    rows = slicer.spread(rows)

    # Apply the lag window first: logged rows are nearly in time order, which makes its sort cheap.
    if previous:
        lag_window = Window.partitionBy(SLICE_COL, _IS_CARRY_IN_COL).orderBy(
            *map(direction, order_by)
        )
        previous_row = F.lag(F.struct(*previous)).over(lag_window)
        rows = rows.withColumn(
            "previous", F.coalesce(previous_row, slicer.last_row(previous, 1))
        )
    if running:
        running_window = (
            Window.partitionBy(*group, SLICE_COL)
            .orderBy(
                F.desc(_IS_CARRY_IN_COL),
                *(direction(name) for name in order_by if name not in group),
            )
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        aggregates = {
            name: agg_fn(name).over(running_window) for name, agg_fn in running.items()
        }
        rows = rows.withColumns(aggregates)
    return rows.filter(~F.col(_IS_CARRY_IN_COL)).drop(SLICE_COL, _IS_CARRY_IN_COL)


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number by ``order_by``. Output partitions follow the same order."""
    return scan_in_order(
        rows.withColumn(name, F.lit(1).cast("long")), order_by, running={name: F.sum}
    )


def _build_carry_in_rows(
    sliced_df: DataFrame, group: Sequence[str], running: RunningAggregates
) -> DataFrame:
    """Aggregate the preceding slices for each group that continues into a later slice."""
    per_slice_df = sliced_df.groupBy(*group, SLICE_COL).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in running.items())
    )
    # Each group has at most one row per slice at this point.
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_slice_df.select(
        *group,
        SLICE_COL,
        *(
            agg_fn(name).over(preceding_window).alias(name)
            for name, agg_fn in running.items()
        ),
        (F.count("*").over(preceding_window) > 0).alias(_IS_CARRY_IN_COL),
    ).filter(_IS_CARRY_IN_COL)
