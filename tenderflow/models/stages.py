"""MLlib transformer for payment features and evaluator for the fee-adjusted score."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.evaluation import Evaluator, MulticlassClassificationEvaluator
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tenderflow.functions.costs import FEE_WEIGHT
from tenderflow.operators.features import add_attempt_features
from tenderflow.operators.fees import DEFAULT_FEES, FeeRow, create_fee_schedule


class AttemptFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds model features to raw attempts and persists its fee schedule."""

    fees = Param(Params._dummy(), "fees", "rows of provider, success fee and fail fee")

    def __init__(self, fees: Sequence[FeeRow] = DEFAULT_FEES):
        super().__init__()
        self._set(fees=fees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fee_schedule = create_fee_schedule(
            dataset.sparkSession, self.getOrDefault(self.fees)
        )
        return add_attempt_features(dataset, fee_schedule)


class FeeAdjustedEvaluator(Evaluator):
    """Evaluator for MLlib tuning: accuracy minus a penalty for the training set's ``mean_fee``."""

    def __init__(self, mean_fee: float, fee_weight: float = FEE_WEIGHT):
        super().__init__()
        self.charge = fee_weight * mean_fee

    def _evaluate(self, dataset: DataFrame) -> float:
        accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
            dataset
        )
        return accuracy - self.charge
