"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ATTEMPTS = StructType(
    [
        StructField("row_id", LongType()),
        StructField("tmsp", TimestampNTZType()),
        StructField("country", StringType()),
        StructField("amount", DoubleType()),
        StructField("success", IntegerType()),
        StructField("psp", StringType()),
        StructField("secured_3d", IntegerType()),
        StructField("card", StringType()),
    ]
)

FEES = StructType(
    [
        StructField("psp", StringType()),
        StructField("success_fee", DoubleType()),
        StructField("fail_fee", DoubleType()),
    ]
)

WORKBOOKS = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("file_bytes", BinaryType()),
    ]
)

EXPORT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *ATTEMPTS.fields,
    ]
)

REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("request_body", StringType()),
    ]
)

SUGGESTIONS = StructType(
    [
        StructField("suggestion_id", LongType()),
        StructField("logged_at", TimestampNTZType()),
        StructField("row_id", LongType()),
        StructField("model_name", StringType()),
        StructField("suggested_psp", StringType()),
    ]
)

ATTEMPT_COLUMNS = tuple(ATTEMPTS.names)

# Attempts have no purchase ID, so the composite key (amount, country) is used as a proxy.
PRICE_KEY = ("amount", "country")

# Chronological sort order for attempts; row_id breaks timestamp ties in logging order.
TIME_ORDER = ("tmsp", "row_id")
