"""Resample sources to target weights using entropy balancing.

Among all sampling rates that meet each source's target word count, the mix uses those closest to
the corpus in relative entropy. They also preserve the distribution of a second column, such as
language, which reweighting the sources would otherwise shift. These rates are exponential tilts,

    rate = min(max_copies, exp(source multiplier + stratum multiplier)),

and the multipliers are found by minimising a convex dual with Newton's method. Texts are never
shuffled, and per-source data stays in DataFrames, so there is no limit on the number of sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.documents import materialize_lookup_table, uniform
from tenderflow.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A source's documents are bucketed to round fractional rates. Each bucket rounds up or down as one.
_NUM_SAMPLING_BUCKETS = 4096
_MAX_NEWTON_STEPS = 50
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a source mix.

    The mix has ``budget`` times the corpus word count, and at most ``max_copies`` of any document.

    The ``max_strata`` largest values of the ``preserve`` column each form a stratum, and the rest
    are pooled into one. Strata keep their shares as far as the targets allow: a share may deviate
    by ``slack`` times its multiplier.
    """

    budget: float = 1.5
    max_copies: int = 2
    preserve: str | None = "lang"
    max_strata: int = 63
    slack: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A solved mix: per-row sizes, and each source's target, rates and round-up buckets."""

    sizes: DataFrame
    sources: DataFrame
    strata: tuple[str | None, ...]
    settings: MixSettings

    def allocation(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the words ``taken``."""
        joined_df = self.sizes.join(self.sources, "source")
        rate = F.get("rates", _stratum_index(F.col("stratum"), self.strata))
        copies = self._copies(rate, F.col("draw"), F.col("size") > 0)
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            rate.alias("rate"),
            "source.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of ``docs`` once per copy, with 1-based ``copy_no``."""
        joined_df = docs.join(
            self.sources, _source_join_key(docs) == self.sources["source"]
        )
        stratum_idx = _stratum_index(_stratum_value(docs, self.settings), self.strata)
        rate = F.get(self.sources["rates"], stratum_idx)
        copies = self._copies(
            rate, _uniform_draw(docs, self.settings), docs["text"].rlike(WORD_PATTERN)
        )
        copy_no = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
        exploded_df = joined_df.select(
            F.struct(docs["*"]).alias("row"), copy_no.alias("copy_no")
        )
        numbered_row = F.col("row").withField("copy_no", F.col("copy_no"))
        return exploded_df.select(numbered_row.alias("row")).select("row.*")

    def _copies(self, rate: Column, draw: Column, has_words: Column) -> Column:
        bucket = _sampling_bucket(rate, draw)
        sources_df = self.sources
        rounds_up = (bucket <= sources_df["last_lot"]) != F.array_contains(
            sources_df["overruled"], bucket
        )
        return F.when(
            has_words, F.floor(rate) + F.when(rounds_up, 1).otherwise(0)
        ).otherwise(0)


def plan_mix(
    docs: DataFrame, weights_df: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Allocate the budget across the sources of ``docs`` by ``weights_df`` (``source``, ``weight``).

    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed
    to the other sources by weight. Rates are rounded up or down to whole copies so that each source
    misses its target by at most half a sampling bucket, usually one of the smallest. A bucket is
    one document, or about 1/4,096 of a large source.

    Null is a valid source and stratum. A source without a weight gets no budget, and multiple
    weights for a source are summed. Null and empty texts have size 0 and no copies; long texts are
    counted in full. Duplicate rows each count and share a bucket, and empty input gives an empty
    mix. Sampling depends on id, text and seed, so reruns are deterministic and ids may be null or
    non-unique.
    """
    sizes_df = docs.select(
        "doc_id",
        _source_join_key(docs).alias("source"),
        _stratum_value(docs, settings).alias("stratum"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        _uniform_draw(docs, settings).alias("draw"),
    )
    sizes_df = materialize(sizes_df, "document-sizes")
    cells_df = sizes_df.groupBy("source", "stratum").agg(F.sum("size").alias("size"))
    cells_df = materialize(cells_df, "cell-sizes")
    top_strata = (
        cells_df.groupBy("stratum").agg(F.sum("size").alias("size")).filter("size > 0")
    )
    top_strata = (
        top_strata.orderBy(F.desc("size"), "stratum")
        .limit(settings.max_strata)
        .collect()
    )
    strata = tuple(row["stratum"] for row in top_strata)
    total_words = cells_df.agg(F.sum("size")).first()[0] or 0
    stratum_sizes = [row["size"] for row in top_strata]
    shares = np.array([*stratum_sizes, total_words - sum(stratum_sizes)]) / max(
        total_words, 1
    )

    stratum_idx = _stratum_index(F.col("stratum"), strata)
    cell_size_aggs = [
        F.sum((stratum_idx == i).cast("double") * F.col("size"))
        for i in range(len(shares))
    ]
    sources_df = cells_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.array(*cell_size_aggs).alias("cell_sizes")
    )
    weights_df = weights_df.groupBy(_source_join_key(weights_df).alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = materialize(
        sources_df.join(weights_df, "source", "left").fillna({"weight": 0}), "sources"
    )

    sources_df, allocated_words = _with_targets(
        sources_df, settings.budget * total_words, settings.max_copies
    )
    multipliers = _solve_stratum_multipliers(
        sources_df, shares * allocated_words, settings
    )
    rates_df = materialize_lookup_table(
        _with_rates(sources_df, multipliers, settings.max_copies), "source-rates"
    )
    round_up_df = _select_round_up_buckets(sizes_df.join(rates_df, "source"), strata)
    return MixPlan(
        sizes_df,
        materialize_lookup_table(round_up_df.join(rates_df, "source"), "mix"),
        strata,
        settings,
    )


def compute_tilted_rates(
    sizes: np.ndarray, targets: np.ndarray, multipliers: np.ndarray, max_copies: int
) -> np.ndarray:
    """Compute rates by source and stratum that meet ``targets``, given the stratum multipliers.

    The sampled word count is concave and piecewise linear in the exponential of a source's
    multiplier, so Newton's method from zero is exact after at most one step per stratum.
    """
    factors = np.exp(multipliers)
    rates = np.zeros_like(sizes)
    for _ in multipliers:
        is_capped = rates >= max_copies
        slope = (sizes * ~is_capped) @ factors
        shortfall = targets - max_copies * (sizes * is_capped).sum(axis=1)
        scale = np.divide(
            shortfall, slope, out=np.full(len(sizes), np.inf), where=slope > 0
        )
        rates = np.clip(np.outer(scale, factors), rates, max_copies)
        if np.array_equal(is_capped, rates >= max_copies):
            break
    return rates.round(12)


def _with_targets(
    sources_df: DataFrame, budget: float, max_copies: int
) -> tuple[DataFrame, float]:
    """Add a ``target`` column by water-filling the budget. Also return the words allocated."""
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * max_copies
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(weight * words_per_weight, cap)
            return sources_df.withColumn("target", target), (
                budget if uncapped_weight else capped_words or 0
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _solve_stratum_multipliers(
    sources_df: DataFrame, stratum_targets: np.ndarray, settings: MixSettings
) -> np.ndarray:
    """Solve for the stratum multipliers with damped Newton steps, one aggregation per step.

    Sources are independent given these multipliers, so each task solves for its source multipliers
    and returns the dual's value, gradient and Hessian with those eliminated.
    """
    n_strata = len(stratum_targets)
    ridge = settings.slack * np.maximum(stratum_targets, 1.0)
    multipliers = np.zeros(n_strata)
    step = np.zeros(n_strata)
    best_objective = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = multipliers + step
        objective, sampled_words, hessian = np.split(
            _aggregate_dual_terms(sources_df, candidate, settings), [1, 1 + n_strata]
        )
        objective = (
            objective[0] - candidate @ stratum_targets + ridge @ candidate**2 / 2
        )
        if objective > best_objective + 1e-12 * stratum_targets.sum():
            step /= 2
            continue
        multipliers, best_objective = candidate, objective
        gradient = sampled_words - stratum_targets + ridge * multipliers
        if np.abs(gradient).max() <= _TOLERANCE * stratum_targets.sum():
            break
        step = -np.linalg.solve(
            hessian.reshape(n_strata, n_strata) + np.diag(ridge), gradient
        )
        step /= max(np.abs(step).max() / 2, 1.0)
    # Round away floating-point noise caused by the order in which task results are summed.
    return multipliers.round(7)


def _aggregate_dual_terms(
    sources_df: DataFrame, multipliers: np.ndarray, settings: MixSettings
) -> np.ndarray:
    max_copies = settings.max_copies

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                batch["cell_sizes"].flatten().to_numpy().reshape(-1, len(multipliers))
            )
            rates = compute_tilted_rates(
                sizes, batch["target"].to_numpy(), multipliers, max_copies
            )
            sampled_words = sizes * rates
            objective = (
                sampled_words
                * (1 + multipliers - np.log(np.where(rates > 0, rates, 1)))
            ).sum()
            uncapped_words = sampled_words * (rates < max_copies)
            uncapped_shares = uncapped_words / np.maximum(
                uncapped_words.sum(axis=1, keepdims=True), 1e-300
            )
            hessian = (
                np.diag(uncapped_words.sum(axis=0)) - uncapped_words.T @ uncapped_shares
            )
            sums = np.concatenate(
                [[objective], sampled_words.sum(axis=0), hessian.ravel()]
            )
            yield pa.record_batch({"entry": np.arange(len(sums)), "part": sums})

    input_df = sources_df.select("cell_sizes", "target")
    partial_sums_df = input_df.mapInArrow(
        compute_partial_sums, "entry long, part double"
    )
    sums = np.zeros(1 + len(multipliers) + len(multipliers) ** 2)
    for index, total in partial_sums_df.groupBy("entry").sum("part").collect():
        sums[index] = total
    return sums


def _with_rates(
    sources_df: DataFrame, multipliers: np.ndarray, max_copies: int
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_rates(cell_sizes: pa.Array, targets: pa.Array) -> pa.Array:
        sizes = cell_sizes.flatten().to_numpy().reshape(-1, len(multipliers))
        rates = compute_tilted_rates(sizes, targets.to_numpy(), multipliers, max_copies)
        return pa.array(list(rates), pa.list_(pa.float64()))

    rates_df = sources_df.withColumn("rates", compute_rates("cell_sizes", "target"))
    return rates_df.select("source", "source_size", "target", "rates")


def _select_round_up_buckets(df: DataFrame, strata: tuple) -> DataFrame:
    """Select the buckets of each source that get an extra copy.

    Buckets up to ``last_lot`` round up. The decision is inverted for those in ``overruled``.
    """
    rate = F.get("rates", _stratum_index(F.col("stratum"), strata))
    buckets_df = df.groupBy(
        "source", "target", _sampling_bucket(rate, F.col("draw")).alias("lot")
    ).agg(
        F.sum("size").alias("size"),
        F.sum(F.floor(rate) * F.col("size")).alias("certain"),
    )
    # From here on a source has at most one row per bucket, regardless of its document count.
    source_window = Window.partitionBy("source")
    shortfall = F.col("target") - F.sum("certain").over(source_window)
    cumulative_midpoint = (
        F.sum("size").over(source_window.orderBy(F.asc_nulls_last("lot")))
        - F.col("size") / 2
    )
    flagged_df = buckets_df.withColumns(
        {"missing": shortfall, "wins": cumulative_midpoint <= shortfall}
    )
    bucket = F.when(F.isnotnull("lot"), F.struct("size", "lot", "wins"))
    buckets_by_size_desc = F.sort_array(F.collect_list(bucket), asc=False)
    return flagged_df.groupBy("source").agg(
        F.max(F.when(bucket["wins"], bucket["lot"]).otherwise(-1)).alias("last_lot"),
        _find_overridden_buckets(
            buckets_by_size_desc, F.max("missing"), F.sum(bucket["size"])
        ).alias("overruled"),
    )


def _find_overridden_buckets(
    buckets_by_size_desc: Column, shortfall: Column, total_size: Column
) -> Column:
    """Return buckets whose rounding is inverted because smaller buckets cannot offset the error."""

    def round_bucket(state: Column, bucket: Column) -> Column:
        remaining_size = state["rest"] - bucket["size"]
        shortfall_if_up = state["missing"] - bucket["size"]
        shortfall_if_down = state["missing"]
        error_if_up, error_if_down = (
            F.greatest(-gap, gap - remaining_size, F.lit(0))
            for gap in (shortfall_if_up, shortfall_if_down)
        )
        rounds_up = F.when(error_if_up == error_if_down, bucket["wins"]).otherwise(
            error_if_up < error_if_down
        )
        updated_overrides = F.concat(state["lots"], F.array(bucket["lot"]))
        return F.struct(
            F.when(rounds_up, shortfall_if_up)
            .otherwise(shortfall_if_down)
            .alias("missing"),
            remaining_size.alias("rest"),
            F.when(rounds_up == bucket["wins"], state["lots"])
            .otherwise(updated_overrides)
            .alias("lots"),
        )

    empty_overrides = F.array().cast("array<long>").alias("lots")
    initial_state = F.struct(
        shortfall.alias("missing"), total_size.alias("rest"), empty_overrides
    )
    return F.aggregate(buckets_by_size_desc, initial_state, round_bucket)["lots"]


def _uniform_draw(docs: DataFrame, settings: MixSettings) -> Column:
    return uniform(docs["doc_id"], docs["text"], F.lit(settings.seed))


def _sampling_bucket(rate: Column, draw: Column) -> Column:
    """Assign a bucket by Pareto sampling.

    The probability of a bucket in the lower half equals the fractional part of ``rate``.
    """
    fraction = rate - F.floor(rate)
    down_weight = draw * (1 - fraction)
    up_weight = fraction * (1 - draw)
    return F.when(
        fraction > 0,
        F.floor(_NUM_SAMPLING_BUCKETS * down_weight / (down_weight + up_weight)),
    )


def _source_join_key(df: DataFrame) -> Column:
    """Wrap ``source`` in a struct to make the join key null-safe."""
    return F.struct(df["source"].alias("source"))


def _stratum_value(docs: DataFrame, settings: MixSettings) -> Column:
    return (docs[settings.preserve] if settings.preserve else F.lit(None)).cast(
        "string"
    )


def _stratum_index(stratum: Column, strata: tuple) -> Column:
    cases = [F.when(stratum.eqNullSafe(value), i) for i, value in enumerate(strata)]
    return F.coalesce(*cases, F.lit(len(strata)))
