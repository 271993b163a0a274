"""Jobs that publish report tables on payment attempts and on external routing models."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.outcomes import sum_columns
from tenderflow.operators import evaluation, profiling, success_rates
from tenderflow.operators.amounts import AmountBoxes, AmountSpread
from tenderflow.operators.fees import compute_overall_metrics
from tenderflow.operators.retries import compute_success_by_retry_count
from tenderflow.session import cached, run_concurrently
from tenderflow.sources.versions import Version, new_version, publish


def write_report(attempts: DataFrame, output_dir: str) -> Version:
    """Publish all report tables, plus the key metrics in the long-format table ``figures``."""
    with new_version(attempts.sparkSession, output_dir) as version:

        def write_tables(
            builder: Callable[[DataFrame], dict[str, DataFrame]],
        ) -> dict[str, DataFrame]:
            return version.write_all(**builder(attempts))

        builders = (
            _build_profile_tables,
            _build_distribution_tables,
            _build_box_plot_tables,
            _build_rate_tables,
            _build_retry_tables,
        )
        table_groups = run_concurrently(
            version.spark, *(partial(write_tables, builder) for builder in builders)
        )
        tables = {name: df for group in table_groups for name, df in group.items()}
        version.write_all(
            figures=_build_key_metrics(tables).coalesce(1),
            **_build_retry_views(tables["retries"])
        )
    return version


def write_model_report(
    suggestion_log: DataFrame, attempts: DataFrame, fees: DataFrame, output_dir: str
) -> Version:
    """Evaluate each model's logged suggestions against the actual provider and publish metrics."""
    mean_fee = compute_overall_metrics(attempts, fees).select("mean_fee").scalar()
    group_cols = ["model_name", "true_psp", "suggested_psp", *evaluation.DIMENSIONS]
    counts = (
        evaluation.match_suggestions_to_attempts(suggestion_log, attempts)
        .groupBy(*group_cols)
        .agg(*sum_columns("suggestions"))
    )
    with cached(counts) as prediction_counts:
        return publish(
            output_dir,
            confusion_matrix=evaluation.confusion_matrix(prediction_counts),
            classification_report=evaluation.build_classification_report(
                prediction_counts
            ),
            model_ranking=evaluation.rank_by_fee_adjusted_score(
                prediction_counts, mean_fee
            ),
            accuracy_by_dimension=evaluation.accuracy_by_dimension(prediction_counts),
        )


def _build_profile_tables(attempts: DataFrame) -> dict[str, DataFrame]:
    return {
        "column_profile": profiling.profile_columns(attempts),
        "numeric_summary": profiling.describe_numeric(attempts),
    }


def _build_distribution_tables(attempts: DataFrame) -> dict[str, DataFrame]:
    distribution = AmountSpread.measure(attempts)
    return {
        "amount_histogram": distribution.histogram(),
        "amount_density": distribution.density(),
    }


def _build_box_plot_tables(attempts: DataFrame) -> dict[str, DataFrame]:
    box_plots = AmountBoxes.measure(attempts)
    return {
        "amount_box_stats": box_plots.statistics(),
        "amount_outliers": box_plots.outliers(),
    }


def _build_rate_tables(attempts: DataFrame) -> dict[str, DataFrame]:
    return {
        "ranked_dimensions": success_rates.rank_dimension_values(attempts),
        "correlation_matrix": profiling.correlation_matrix(attempts),
    }


def _build_retry_tables(attempts: DataFrame) -> dict[str, DataFrame]:
    return {"retries": compute_success_by_retry_count(attempts)}


def _build_retry_views(retries: DataFrame) -> dict[str, DataFrame]:
    overall_retries = retries.filter(F.col("breakdown") == "overall")
    provider_retries = retries.filter(F.col("breakdown") == "provider")
    return {
        "retry_success_rate": overall_retries.select("retry_count", "success_rate"),
        "psp_retry_success_rate": provider_retries.select(
            "psp", "retry_count", "success_rate"
        ),
        "psp_retry_frequency": provider_retries.select(
            "psp", "retry_count", "retry_frequency"
        ),
    }


def _build_key_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Extract key metrics from the written tables as ``(section, item, retry_count, figure)``."""

    def build_section(
        df: DataFrame, name: Column, item: Column, value: Column
    ) -> DataFrame:
        retry_count = (
            F.col("retry_count") if "retry_count" in df.columns else F.lit(None)
        )
        return df.select(
            name.alias("section"),
            item.alias("item"),
            retry_count.cast("long").alias("retry_count"),
            value.cast("double").alias("figure"),
        )

    success_summary = tables["numeric_summary"].filter(
        F.col("column_name") == "success"
    )
    ranked = tables["ranked_dimensions"]
    attempt_counts = ranked.filter(F.col("dimension").isin("country", "psp"))
    correlations = tables["correlation_matrix"].filter(F.col("column_a") == "success")
    overall_retries = tables["retries"].filter(F.col("breakdown") == "overall")
    provider_retries = tables["retries"].filter(F.col("breakdown") == "provider")
    item = F.col("item")
    psp = F.col("psp")
    rate = F.col("success_rate")
    sections = [
        build_section(
            success_summary, F.lit("overall"), F.lit("all"), 100 * F.col("mean_value")
        ),
        build_section(
            attempt_counts,
            F.concat(F.lit("count_"), "dimension"),
            item,
            F.col("attempts"),
        ),
        build_section(ranked, F.concat(F.lit("rate_"), "dimension"), item, rate),
        build_section(
            correlations,
            F.lit("success_correlation"),
            F.col("column_b"),
            F.col("correlation"),
        ),
        build_section(overall_retries, F.lit("retry_rate"), F.lit("all"), rate),
        build_section(provider_retries, F.lit("psp_retry_rate"), psp, rate),
        build_section(
            provider_retries,
            F.lit("psp_retry_frequency"),
            psp,
            F.col("retry_frequency"),
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
