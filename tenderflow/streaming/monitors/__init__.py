"""Streaming monitors for providers, prices, purchases, requests and models.

Each monitor has ``start``, which starts its streaming query, and ``read``, which any session can
call to get the table as of the last completed micro-batch.
"""

from tenderflow.streaming.monitors.aggregates import (
    HourlyProviderStats,
    RequestQuality,
    RetryState,
)
from tenderflow.streaming.monitors.failed_purchases import FailedPurchases
from tenderflow.streaming.monitors.model_accuracy import ModelAccuracy

__all__ = [
    "FailedPurchases",
    "HourlyProviderStats",
    "ModelAccuracy",
    "RequestQuality",
    "RetryState",
]
