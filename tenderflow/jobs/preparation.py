"""Jobs that prepare attempts for modelling: sorting, encoding, splitting, imputing and scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.models.preprocessor import (
    SCALED_FEATURES,
    ZERO_FILLED_FEATURES,
    Preprocessor,
    compute_imputation_statistics,
)
from tenderflow.models.scaling import SCALED_PREFIX, fit_scaler
from tenderflow.operators import encoding
from tenderflow.operators.features import (
    MODEL_FEATURES,
    filter_incomplete_features,
    filter_complete_features,
    add_attempt_features,
    add_missing_feature_mask,
)
from tenderflow.operators.fees import unpriced_attempts
from tenderflow.operators.retries import sort_by_country_and_time
from tenderflow.operators.splits import (
    SEED,
    SPLIT_NAMES,
    filter_training_rows,
    assign_split,
)
from tenderflow.session import materialize
from tenderflow.sources.versions import (
    Version,
    get_current_version,
    new_version,
    publish,
)


def quarantine_unpriced(
    attempts: DataFrame, fees: DataFrame, output_dir: str
) -> Version:
    """Publish ``unpriced_attempts``: attempts whose provider is missing from the fee schedule."""
    return publish(output_dir, unpriced_attempts=unpriced_attempts(attempts, fees))


def sort_history(attempts: DataFrame, output_dir: str) -> Version:
    """Publish ``attempts`` globally sorted by country and time when read in file name order."""
    return publish(output_dir, attempts=sort_by_country_and_time(attempts))


def split_attempts(attempts: DataFrame, output_dir: str, seed: int = SEED) -> Version:
    """Publish ``attempts`` partitioned by split so that each split can be read independently."""
    with new_version(attempts.sparkSession, output_dir) as version:
        version.write_parts(
            "attempts", assign_split(attempts, seed), "split_name", SPLIT_NAMES
        )
    return version


def fit_vocabularies(attempts: DataFrame, model_dir: str) -> Version:
    """Build and publish the country, card and provider ``vocabularies``."""
    vocabularies = encoding.build_vocabularies(attempts, ["country", "card", "psp"])
    return publish(model_dir, vocabularies=vocabularies)


def encode_attempts(attempts: DataFrame, model_dir: str) -> DataFrame:
    """Add one-hot flags and encoded and decoded provider labels using published vocabularies."""
    vocabularies = get_current_version(attempts.sparkSession, model_dir).read(
        "vocabularies"
    )
    return (
        attempts.transform(
            encoding.with_one_hot, vocabularies, "country", "country_flags"
        )
        .transform(encoding.with_one_hot, vocabularies, "card", "card_flags")
        .transform(encoding.with_label, vocabularies, "psp", "psp_label")
        .transform(
            encoding.with_decoded_label, vocabularies, "psp", "psp_label", "decoded_psp"
        )
    )


def fit_preprocessor(
    attempts: DataFrame, fees: DataFrame, model_dir: str, publish_rows: bool = False
) -> Version:
    """Publish the fitted ``preprocessor``, ``unpriced_attempts`` and optional ``prepared`` rows."""
    spark = attempts.sparkSession
    columns = SCALED_FEATURES + (
        ("row_id", *ZERO_FILLED_FEATURES) if publish_rows else ()
    )
    features = materialize(
        add_attempt_features(attempts, fees).select(*columns), "features"
    )
    with new_version(spark, model_dir) as version:
        path = version.location("preprocessor")
        Preprocessor(fees, compute_imputation_statistics(features)).save(path)
        tables = {"unpriced_attempts": unpriced_attempts(attempts, fees)}
        if publish_rows:
            tables["prepared"] = Preprocessor.load(spark, path).fill_and_scale(features)
        version.write_all(**tables)
    return version


def apply_preprocessor(attempts: DataFrame, model_dir: str) -> DataFrame:
    """Transform new attempts with the published preprocessor, without refitting it."""
    spark = attempts.sparkSession
    path = get_current_version(spark, model_dir).location("preprocessor")
    return Preprocessor.load(spark, path).transform(attempts)


def prepare_examples(
    attempts: DataFrame,
    fees: DataFrame,
    version: Version,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the attempts that have all model features, with their split and ``extra_cols``.

    Incomplete attempts are written to ``version`` as ``set_aside``, along with the ``fees`` used.
    """
    df = add_attempt_features(attempts, fees).select(
        "row_id", "psp", *extra_cols, *MODEL_FEATURES
    )
    features = materialize(add_missing_feature_mask(df), "features")
    incomplete = filter_incomplete_features(features).select(
        "row_id", "psp", "missing_features"
    )
    version.write_all(set_aside=incomplete, fees=fees)
    return assign_split(filter_complete_features(features))


def scale_features(attempts: DataFrame, fees: DataFrame, model_dir: str) -> DataFrame:
    """Publish a ``scaler`` fitted on the training split, and return all examples standardised."""
    with new_version(attempts.sparkSession, model_dir) as version:
        examples = prepare_examples(attempts, fees, version)
        scaler = fit_scaler(filter_training_rows(examples), MODEL_FEATURES)
        scaler.save(version.location("scaler"))
    scaled_cols = (F.col(SCALED_PREFIX + name).alias(name) for name in MODEL_FEATURES)
    return scaler.transform(examples).select(
        "row_id", "psp", "split_name", *scaled_cols
    )
