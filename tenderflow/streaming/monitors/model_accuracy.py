"""Join a stream of suggestions with a stream of attempts to measure model accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderflow.functions.outcomes import sum_columns, success_rate
from tenderflow.operators.evaluation import match_suggestions_to_attempts
from tenderflow.operators.shaping import where_filled
from tenderflow.session import cached
from tenderflow.sources.incremental import IncrementalTable
from tenderflow.streaming.runner import start_foreach_batch


class ModelAccuracy:
    """Tracks how often the suggested provider was the one used, per external model and day.

    Either side of the join may arrive first, with unbounded delay, so a stream-stream join would
    keep every attempt in its state store indefinitely. Instead, both sides are stored as narrow
    Parquet tables, and each micro-batch is joined with the matching id range of the other side.
    """

    _SUGGESTION = ("suggestion_id", "row_id", "model_name", "log_date", "suggested_psp")
    _ATTEMPT = ("row_id", "psp", "success")

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self._table = IncrementalTable(spark, f"{output_dir}/table", self._per_day)
        self._suggestions = IncrementalTable(spark, f"{output_dir}/suggestions")
        self._attempts = IncrementalTable(spark, f"{output_dir}/attempts")

    def start(
        self, suggestions: DataFrame, attempts: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        with_log_date = suggestions.withColumn(
            "log_date", F.col("logged_at").cast("date")
        )
        events = with_log_date.unionByName(attempts, allowMissingColumns=True)
        columns = dict.fromkeys(self._SUGGESTION + self._ATTEMPT)
        return start_foreach_batch(
            events.select(*columns), self._match, self._output_dir, interval
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "model_name",
            "log_date",
            "suggestions",
            "hits",
            (F.col("hits") / F.col("suggestions")).alias("accuracy"),
            success_rate().alias("hit_success_rate"),
        )

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        attempts = where_filled(batch, "psp").select(*self._ATTEMPT)
        suggestions = (
            where_filled(batch, "suggested_psp").select(*self._SUGGESTION).distinct()
        )
        if batch_id > 0:
            seen = self._suggestions.unmerged_near(
                batch, "suggestion_id", before=batch_id
            )
            suggestions = suggestions.join(seen, "suggestion_id", "anti")

        with cached(suggestions):
            self._suggestions.commit(batch_id, suggestions)
            self._attempts.commit(batch_id, attempts)
            stored_attempts = self._attempts.unmerged_near(
                suggestions, "row_id", before=batch_id + 1
            )
            matched = match_suggestions_to_attempts(
                suggestions, stored_attempts, "log_date"
            )
            if batch_id > 0:
                prior_suggestions = self._suggestions.unmerged_near(
                    attempts, "row_id", before=batch_id
                )
                matched = matched.unionByName(
                    match_suggestions_to_attempts(
                        prior_suggestions, attempts, "log_date"
                    )
                )
            self._table.commit(batch_id, self._per_day(self._with_hits(matched)))

    @staticmethod
    def _with_hits(matched: DataFrame) -> DataFrame:
        is_hit = F.col("suggested_psp") == F.col("true_psp")
        hits = F.when(is_hit, F.col("suggestions")).otherwise(0)
        outcomes = F.when(F.col("success").isNotNull(), hits)
        return matched.withColumns(
            {"hits": hits, "outcomes": outcomes, "successes": hits * F.col("success")}
        )

    @staticmethod
    def _per_day(counts: DataFrame) -> DataFrame:
        totals = sum_columns("suggestions", "hits", "outcomes", "successes")
        return counts.groupBy("model_name", "log_date").agg(*totals)
