"""Streaming request scoring with exactly-once output across restarts."""

import math
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderflow.jobs.training import train_forest
from tenderflow.models.provider import ForestSettings
from tenderflow.models.serving import Recommender, RequestRules
from tenderflow.operators.retries import (
    to_price_history,
    merge_price_history,
    add_retry_features_as_of,
)
from tenderflow.operators.shaping import where_filled
from tenderflow.schemas import ATTEMPT_COLUMNS, PRICE_KEY, TIME_ORDER
from tenderflow.session import cached, materialize
from tenderflow.sources.incremental import IncrementalTable
from tenderflow.sources.requests import (
    RESPONSE_FIELD,
    filter_accepted_requests,
    validate_requests,
    rejected_requests,
)
from tenderflow.sources.versions import (
    get_current_version,
    find_current_version,
    build_lineage_marker,
)
from tenderflow.streaming.ingest import LiveAttempts
from tenderflow.streaming.runner import start, start_foreach_batch

CORRECTIONS_PER_MODEL = 100_000

_RESPONSE_COLUMNS = ("request_id", "received_at", "transaction_fee", "recommended_psp")
# Up to this many history rows per request, a full scan is cheaper than filtering with joins.
_SCANNED_ROWS_PER_REQUEST = 20


def _deduplicate_and_validate(requests: DataFrame) -> DataFrame:
    return validate_requests(requests.dropDuplicates(["request_id"]))


def _merge_history_times(pieces: DataFrame, *also_by: str) -> DataFrame:
    """Merge partial price histories, keeping only the timestamp of the ``last`` attempt.

    Scoring needs no other field of that attempt, and Spark can aggregate it without a sort.
    """
    merged = merge_price_history(
        pieces.withColumn("last", F.col("last.tmsp")), *also_by
    )
    last_attempt = F.expr(
        "struct(last AS tmsp, bigint(NULL) AS row_id, int(NULL) AS success)"
    )
    return merged.withColumn("last", last_attempt)


def _merge_daily_history(pieces: DataFrame) -> DataFrame:
    return _merge_history_times(pieces, "day")


def _summarize_prior_history(daily_history: DataFrame, totals: DataFrame) -> DataFrame:
    """Summarize the attempts that precede ``daily_history`` by subtracting it from ``totals``.

    These attempts are too old to trigger a retry, so only their count and first timestamp matter.
    """
    negated_counts = daily_history.drop("day").withColumn(
        "attempts", -F.col("attempts")
    )
    prior_history = _merge_history_times(totals.unionByName(negated_counts)).filter(
        "attempts > 0"
    )
    return prior_history.withColumn(
        "last", F.col("last").withField("tmsp", F.col("first_tmsp"))
    )


@dataclass(frozen=True)
class RequestScorer:
    """Scores requests with the random forest version that is current when the query starts.

    Appends JSON lines to ``<output_dir>/responses``, partitioned by status. Scored requests go to
    ``status=accepted``; the other partitions hold quarantined requests.
    """

    spark: SparkSession
    output_dir: str

    _EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    _RESPONSE = (
        "request_id bigint, received_at timestamp_ntz, transaction_fee double, "
        f"{RESPONSE_FIELD} string, request_body string, status string"
    )

    def start(
        self,
        requests: DataFrame,
        model_dir: str,
        interval: str | None = None,
        rules: RequestRules = RequestRules(),
    ) -> StreamingQuery:
        recommender = Recommender.load(
            get_current_version(self.spark, model_dir), rules
        )
        # Rejected requests are zero-filled, scored and then masked, so that a single pass over
        # the stream and a single commit write both the responses and the quarantined rows.
        scored = recommender.recommend(
            _deduplicate_and_validate(requests).fillna(0, ["amount", "secured_3d"])
        )
        is_accepted = F.col("status") == "accepted"
        responses = scored.select(
            "request_id",
            "received_at",
            F.when(is_accepted, F.col("transaction_fee")).alias("transaction_fee"),
            F.when(is_accepted, F.col("recommended_psp")).alias(RESPONSE_FIELD),
            "request_body",
            "status",
        )
        writer = responses.writeStream.format("json").partitionBy("status")
        writer = writer.options(
            path=f"{self.output_dir}/responses", **self._EXACT_TIMES
        )
        return start(self.spark, writer, self.output_dir, interval)

    def answers(self) -> DataFrame:
        accepted = filter_accepted_requests(self._responses())
        return accepted.withColumnRenamed(RESPONSE_FIELD, "recommended_psp").select(
            *_RESPONSE_COLUMNS
        )

    def rejected(self) -> DataFrame:
        return rejected_requests(self._responses())

    def _responses(self) -> DataFrame:
        reader = self.spark.read.schema(self._RESPONSE).options(**self._EXACT_TIMES)
        return reader.json(f"{self.output_dir}/responses")


class HistoryScorer:
    """Scores requests with point-in-time retry features computed from a stream of attempts.

    Features cover all earlier attempts with the same price key that have arrived by the request's
    micro-batch. Scoring does not wait for late data, and responses are never updated. Only attempts
    with the request's price key and day are read individually. Surrounding days are read as daily
    aggregates, and all earlier history as one total per price key. A request backlog needs most
    attempts in its date range, so that range is scanned in full instead of being filtered by key.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._output_dir = spark, output_dir
        self.answers = IncrementalTable(spark, f"{output_dir}/answers")
        self.rejected = IncrementalTable(spark, f"{output_dir}/rejected_requests")
        self._attempts = IncrementalTable(
            spark, f"{output_dir}/attempts", cluster_by="day"
        )
        self._days = IncrementalTable(
            spark, f"{output_dir}/days", _merge_daily_history, cluster_by="day"
        )
        self._totals = IncrementalTable(
            spark, f"{output_dir}/totals", _merge_history_times
        )

    def start(
        self,
        requests: DataFrame,
        attempts: DataFrame,
        model_dir: str,
        interval: str | None = None,
        rules: RequestRules = RequestRules(),
    ) -> StreamingQuery:
        recommender = Recommender.load(
            get_current_version(self._spark, model_dir), rules
        )
        validated_requests = _deduplicate_and_validate(requests)
        timestamped_attempts = where_filled(attempts, "tmsp").select(
            *PRICE_KEY, *TIME_ORDER, "success"
        )

        def score_batch(batch: DataFrame, batch_id: int) -> None:
            # Each task writes either requests or attempts, so reads of one skip the other's files.
            batch = materialize(batch, "arrivals")
            self._remember(to_price_history(where_filled(batch, "tmsp")), batch_id)

            batch_requests = where_filled(batch, "request_id").select(
                *validated_requests.columns
            )
            self.rejected.commit(batch_id, rejected_requests(batch_requests))
            accepted = filter_accepted_requests(batch_requests)
            enriched = add_retry_features_as_of(
                accepted, self._history_for(accepted, batch_id)
            )
            responses = recommender.recommend(enriched.drop("previous_row_id")).select(
                *_RESPONSE_COLUMNS,
                F.col("retry_count").cast("long"),
                F.col("is_retry").cast("boolean"),
                "time_since_first_attempt",
            )
            self.answers.commit(batch_id, responses)

        events = validated_requests.unionByName(
            timestamped_attempts, allowMissingColumns=True
        )
        return start_foreach_batch(events, score_batch, self._output_dir, interval)

    def _remember(self, pieces: DataFrame, batch_id: int) -> None:
        pieces = pieces.withColumn("day", F.col("first_tmsp").cast("date"))
        self._attempts.commit(batch_id, pieces)
        daily_history = materialize(self._days.merge(pieces), "days")
        self._days.commit(batch_id, daily_history)
        self._totals.commit(batch_id, self._totals.merge(daily_history))

    def _history_for(self, requests: DataFrame, batch_id: int) -> DataFrame:
        request_keys = requests.select(
            *PRICE_KEY, F.col("received_at").cast("date").alias("day")
        )
        request_count, lookback_day = request_keys.agg(
            F.count("*"), F.min("day") - 1
        ).first()
        attempts = self._attempts.unmerged_near(
            request_keys, "day", before=batch_id + 1
        )
        daily_history = self._days.unmerged(before=batch_id + 1).filter(
            F.col("day") >= F.lit(lookback_day)
        )
        totals = self._totals.unmerged(before=batch_id + 1)

        candidate_history = (
            attempts.unionByName(daily_history).drop("day").unionByName(totals)
        )
        if candidate_history.count() <= _SCANNED_ROWS_PER_REQUEST * request_count:
            lookback_history = daily_history.filter(
                F.col("day") == F.lit(lookback_day)
            ).drop("day")
            prior_history = lookback_history.unionByName(
                _summarize_prior_history(daily_history, totals)
            )
            return attempts.drop("day").unionByName(
                materialize(prior_history, "price-history")
            )

        request_keys = request_keys.distinct()
        same_day_attempts = attempts.join(request_keys, request_keys.columns, "semi")
        daily_history, totals = (
            df.join(request_keys, list(PRICE_KEY), "semi")
            for df in (daily_history, totals)
        )
        recent_history = same_day_attempts.unionByName(
            daily_history.join(request_keys, request_keys.columns, "anti")
        ).drop("day")
        return materialize(
            recent_history.unionByName(_summarize_prior_history(daily_history, totals)),
            "price-history",
        )


class LatestModelScorer:
    """Scores each micro-batch with the latest published random forest and records its version.

    Models are swapped between micro-batches, and only once fully written, so retraining never
    blocks or drops a request.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._output_dir = spark, output_dir
        self.answers = IncrementalTable(spark, f"{output_dir}/answers")
        self.rejected = IncrementalTable(spark, f"{output_dir}/rejected_requests")

    def start(
        self,
        requests: DataFrame,
        model_dir: str,
        interval: str | None = None,
        rules: RequestRules = RequestRules(),
    ) -> StreamingQuery:
        load_cached_model = lru_cache(maxsize=1)(Recommender.load)

        def score_batch(batch: DataFrame, batch_id: int) -> None:
            version = get_current_version(self._spark, model_dir)
            with cached(batch):
                self.rejected.commit(batch_id, rejected_requests(batch))
                responses = load_cached_model(version, rules).recommend(
                    filter_accepted_requests(batch)
                )
                model_version = F.lit(version.number).alias("model_version")
                self.answers.commit(
                    batch_id, responses.select(*_RESPONSE_COLUMNS, model_version)
                )

        return start_foreach_batch(
            _deduplicate_and_validate(requests), score_batch, self._output_dir, interval
        )


def retrain_on_corrections(
    updates: DataFrame,
    attempts: LiveAttempts,
    fees: DataFrame,
    model_dir: str,
    interval: str | None = None,
    settings: ForestSettings = ForestSettings(),
    corrections_per_model: int = CORRECTIONS_PER_MODEL,
) -> StreamingQuery:
    """Upsert corrections at each ``interval`` and periodically retrain on the corrected table.

    Training scans the full table, so it runs only on the first correction and then once every
    ``corrections_per_model`` corrections. Replaying a micro-batch publishes no duplicate model.
    """
    spark = updates.sparkSession
    correction_counts = IncrementalTable(
        spark,
        f"{attempts.output_dir}/received",
        lambda df: df.selectExpr("sum(n) AS n"),
    )

    def upsert_and_retrain(corrections: DataFrame, batch_id: int) -> None:
        attempts.upsert(corrections, batch_id)
        correction_counts.commit(batch_id, corrections.selectExpr("count(*) AS n"))
        total_corrections = correction_counts.merge(
            correction_counts.unmerged(before=batch_id + 1)
        ).first()[0]
        current_cycle, previous_cycle = (
            math.ceil(n / corrections_per_model)
            for n in (total_corrections, total_corrections - corrections.count())
        )
        if current_cycle == previous_cycle:
            return
        lineage_marker = build_lineage_marker(
            attempts.output_dir, batch_id, total_corrections
        )
        current_version = find_current_version(spark, model_dir)
        if current_version is None or not current_version.has(lineage_marker):
            corrected_attempts = materialize(
                attempts.read().select(*ATTEMPT_COLUMNS), "corrected-attempts"
            )
            train_forest(
                corrected_attempts,
                fees,
                model_dir,
                settings=settings,
                origin=lineage_marker,
            )

    return start_foreach_batch(
        updates, upsert_and_retrain, attempts.output_dir, interval
    )
