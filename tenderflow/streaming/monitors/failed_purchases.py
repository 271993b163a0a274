"""Sessionize a stream of attempts into purchases, which late-arriving attempts can still update."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderflow.functions.clock import epoch_hour
from tenderflow.functions.outcomes import sum_columns
from tenderflow.operators.purchases import sessionize_purchases, add_purchase_no
from tenderflow.operators.retries import RETRY_GAP
from tenderflow.schemas import PRICE_KEY, TIME_ORDER
from tenderflow.session import cached, materialize
from tenderflow.sources.incremental import IncrementalTable
from tenderflow.streaming.runner import start_foreach_batch


class FailedPurchases:
    """Tracks purchases that were retried and are still unpaid.

    Spark's session windows are either closed by a watermark or fully rewritten in every
    micro-batch, so the purchases table serves as the state instead. New attempts are merged with
    nearby stored purchases. Replaced purchases are retracted with weight -1 and the merged ones are
    inserted with weight +1; the table holds the rows with a non-zero net weight.
    """

    _COLUMNS = ("country", "amount", "started_at", "ended_at", "attempts", "succeeded")

    def __init__(
        self, spark: SparkSession, output_dir: str, gap: timedelta = RETRY_GAP
    ):
        self._output_dir = output_dir
        self._gap = gap
        self._table = IncrementalTable(
            spark, f"{output_dir}/table", self._net, cluster_by="ended_at"
        )

    def start(self, attempts: DataFrame, interval: str | None = None) -> StreamingQuery:
        projected = attempts.select(*TIME_ORDER, *PRICE_KEY, "success", "psp")
        return start_foreach_batch(projected, self._chain, self._output_dir, interval)

    def read(self) -> DataFrame:
        failed = self._table.read().filter(
            (F.col("attempts") > 1) & ~F.col("succeeded")
        )
        return failed.drop("succeeded", "weight")

    def _chain(self, attempts: DataFrame, batch_id: int) -> None:
        purchases = (
            sessionize_purchases(attempts, gap=self._gap)
            .withColumn("succeeded", F.col("paid_on_attempt").isNotNull())
            .select(*self._COLUMNS, F.lit(1).cast("long").alias("weight"))
        )
        if batch_id == 0:
            self._table.commit(batch_id, purchases)
            return
        with cached(purchases) as new_purchases:
            candidates = self._stored_near(new_purchases, batch_id)
            retractions = candidates.withColumn("weight", -F.col("weight"))
            merged = self._joined(candidates.unionByName(new_purchases))
            self._table.commit(batch_id, self._net(merged.unionByName(retractions)))

    def _stored_near(self, new_purchases: DataFrame, batch_id: int) -> DataFrame:
        """Return stored purchases that share a price key and hour bucket with a new purchase.

        Each new purchase's time range is first padded by the session gap on both sides.
        """
        padded = new_purchases.withColumns(
            {
                "started_at": F.col("started_at") - self._gap,
                "ended_at": F.col("ended_at") + self._gap,
            }
        )
        # Collect the bounds as literals so that predicate pushdown can skip older Parquet files.
        bounds = padded.selectExpr(
            "string(min(started_at))", "string(max(ended_at))"
        ).first()
        earliest, latest = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        in_range = self._table.unmerged(before=batch_id).filter(
            (F.col("ended_at") >= earliest) & (F.col("started_at") <= latest)
        )

        join_key = [*PRICE_KEY, "hour_no"]
        hours = F.explode(F.sequence(epoch_hour("started_at"), epoch_hour("ended_at")))
        affected_keys = padded.withColumn("hour_no", hours).select(*join_key).distinct()
        candidates = in_range.withColumn("hour_no", hours).join(
            affected_keys, join_key, "semi"
        )
        return self._net(candidates, "hour_no").drop("hour_no").distinct()

    def _joined(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions per day to limit skew from hot price keys, then across day boundaries."""
        started = F.col("started_at")
        ended = F.col("ended_at")
        days = F.explode(F.sequence(started.cast("date"), ended.cast("date")))
        day_start, day_end = (
            F.date_add("day", offset).cast("timestamp_ntz") for offset in (0, 1)
        )
        daily = sessions.withColumn("day", days).withColumns(
            {
                "started_at": F.greatest(started, day_start),
                "ended_at": F.least(ended, day_end),
                "attempts": F.when(started >= day_start, F.col("attempts")).otherwise(
                    0
                ),
            }
        )
        daily_merged = materialize(
            self._joined_within(daily, [*PRICE_KEY, "day"]), "daily-purchases"
        )
        near_midnight = (started - self._gap <= day_start) | (
            ended + self._gap >= day_end
        )
        boundary_merged = self._joined_within(
            daily_merged.filter(near_midnight), PRICE_KEY
        )
        purchases = (
            daily_merged.filter(~near_midnight).drop("day").unionByName(boundary_merged)
        )
        return purchases.select(*self._COLUMNS, F.lit(1).cast("long").alias("weight"))

    def _joined_within(
        self, sessions: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        return (
            add_purchase_no(
                sessions, partition_by, ["started_at", "ended_at"], self._gap
            )
            .groupBy(*partition_by, "purchase_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *sum_columns("attempts"),
                F.bool_or("succeeded").alias("succeeded"),
            )
            .drop("purchase_no")
        )

    def _net(self, changes: DataFrame, *extra_keys: str) -> DataFrame:
        net_weights = changes.groupBy(*self._COLUMNS, *extra_keys).agg(
            *sum_columns("weight")
        )
        return net_weights.filter(F.col("weight") != 0)
