"""Monitors implemented as streaming aggregations backed by Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderflow.functions.clock import hour_start
from tenderflow.functions.costs import total_fees
from tenderflow.functions.outcomes import count_outcomes, success_rate
from tenderflow.operators.retries import to_price_history, merge_price_history
from tenderflow.operators.shaping import get_latest_per_key, where_filled
from tenderflow.schemas import PRICE_KEY
from tenderflow.sources.incremental import IncrementalTable
from tenderflow.sources.requests import validate_requests
from tenderflow.streaming.runner import start_foreach_batch


class _RunningAggregate:
    """A streaming aggregation whose updated groups are upserted into a table by ``KEY``."""

    KEY: Sequence[str]

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self._table = IncrementalTable(
            spark,
            f"{output_dir}/table",
            lambda df: get_latest_per_key(df, self.KEY, ["batch_id"]),
        )

    def _follow(self, aggregates: DataFrame, interval: str | None) -> StreamingQuery:
        def upsert(batch: DataFrame, batch_id: int) -> None:
            with_batch_id = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            self._table.commit(batch_id, with_batch_id)

        return start_foreach_batch(
            aggregates, upsert, self._output_dir, interval, "update"
        )


class HourlyProviderStats(_RunningAggregate):
    """Tracks attempt volume, success rate and fees per provider and clock hour."""

    KEY = ("hour_start", "psp")

    def start(
        self, attempts: DataFrame, fees: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        hourly_stats = (
            where_filled(attempts, "tmsp", "psp")
            .groupBy(hour_start(F.col("tmsp")).alias("hour_start"), "psp")
            .agg(*count_outcomes())
            .join(fees, "psp", "left")
            .withColumn("total_fee", total_fees())
            .select(*self.KEY, "attempts", "outcomes", success_rate(), "total_fee")
        )
        return self._follow(hourly_stats, interval)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")


class RetryState(_RunningAggregate):
    """Maintains a lookup row per price key for computing the next payment's retry features."""

    KEY = PRICE_KEY

    def start(self, attempts: DataFrame, interval: str | None = None) -> StreamingQuery:
        return self._follow(merge_price_history(to_price_history(attempts)), interval)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "country",
            "amount",
            F.col("attempts").alias("next_retry_count"),
            "first_tmsp",
            *(
                F.col("last")[name].alias(f"last_{name}")
                for name in ("row_id", "tmsp", "success")
            ),
        )


class RequestQuality:
    """Counts distinct requests and total deliveries (including duplicates) per day and status.

    A single aggregation with grouping sets keeps one row per request and one per day and status.
    Each delivery is therefore parsed once, and a hot request id is pre-aggregated map-side.
    """

    KEY = ("request_date", "status")

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self._table = IncrementalTable(spark, f"{output_dir}/table", self._merge)

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        deliveries = validate_requests(requests).select(
            "request_id",
            F.col("received_at").cast("date").alias("request_date"),
            "status",
            # In a streaming query this is the micro-batch timestamp, which is stable on replay.
            F.current_timestamp().alias("batch_time"),
        )
        request_key = [*self.KEY, "request_id"]
        counts = deliveries.groupingSets([request_key, self.KEY], *request_key).agg(
            (F.grouping("request_id") == 1).alias("is_total"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            F.count("*").alias("deliveries"),
        )
        changes = counts.select(
            *self.KEY,
            (F.col("is_new") & ~F.col("is_total")).cast("long").alias("requests"),
            F.when(F.col("is_total"), F.col("deliveries")).alias("deliveries"),
        )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            self._table.commit(batch_id, self._merge(batch))

        return start_foreach_batch(
            changes, commit_batch, self._output_dir, interval, "update"
        )

    def read(self) -> DataFrame:
        daily_total = F.sum("requests").over(Window.partitionBy("request_date"))
        return self._table.read().withColumn(
            "day_share", F.col("requests") / daily_total
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        """Merge counts by key. ``requests`` is a per-batch delta; ``deliveries`` is cumulative."""
        return changes.groupBy(*self.KEY).agg(
            F.sum("requests").alias("requests"), F.max("deliveries").alias("deliveries")
        )
