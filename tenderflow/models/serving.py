"""Serving provider recommendations from a published random forest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.models.provider import ProviderModel
from tenderflow.operators.encoding import one_hot_encode
from tenderflow.operators.features import build_request_features
from tenderflow.sources.versions import Version


@dataclass(frozen=True)
class RequestRules:
    """Options for deriving features from requests; see ``build_request_features``."""

    fee_key: str = "card"
    category_flags: bool = True


@dataclass(frozen=True)
class Recommender:
    """A random forest with the fee schedule and optional vocabularies used to train it."""

    forest: ProviderModel
    fees: DataFrame
    rules: RequestRules
    vocabularies: DataFrame | None = None

    @classmethod
    def load(
        cls, version: Version, rules: RequestRules = RequestRules()
    ) -> "Recommender":
        forest = ProviderModel.load(version.location("forest"))
        vocabularies = (
            version.read("vocabularies") if version.has("vocabularies") else None
        )
        return cls(forest, version.read("fees"), rules, vocabularies)

    def recommend(self, requests: DataFrame) -> DataFrame:
        """Add the feature columns, ``recommended_psp`` and ``recommended_probability``.

        ``requests`` is a batch or streaming DataFrame of accepted requests.
        """
        features = build_request_features(
            requests, self.fees, self.rules.fee_key, self.rules.category_flags
        )
        if self.vocabularies is not None:
            features, one_hot_cols = one_hot_encode(features, self.vocabularies)
            if not self.rules.category_flags:
                features = features.withColumns(dict.fromkeys(one_hot_cols, F.lit(0)))
        return self.forest.predict(features).select(
            *features.columns,
            F.col("predicted_psp").alias("recommended_psp"),
            F.col("predicted_probability").alias("recommended_probability"),
        )
