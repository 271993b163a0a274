"""Read and validate JSON provider recommendation requests, and write responses as JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions.json_limits import enforce_parser_limits
from tenderflow.operators.shaping import evaluated_once
from tenderflow.schemas import REQUESTS
from tenderflow.sources.tables import MAX_BYTES_PER_BATCH
from tenderflow.sources.text_lines import (
    number_lines,
    number_streamed_lines,
    with_file_split,
)

# Required JSON fields, keyed by output column name.
REQUIRED_FIELDS = {
    "country": "country",
    "amount": "amount",
    "secured_3d": "3D_secured",
    "card": "card",
}
# JSON fields that hold the provider in a request (optional) and in a response.
PROVIDER_FIELD = "PSP"
RESPONSE_FIELD = "recommended_PSP"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "s"


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files with one JSON request per line; see ``_parse_request_lines``."""
    return _parse_request_lines(number_lines(with_file_split(spark.read.text(path))))


def stream_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files with one JSON request per line, reading large files in parallel splits."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return _parse_request_lines(number_streamed_lines(reader.text(folder)))


def _parse_request_lines(lines: DataFrame) -> DataFrame:
    """Parse ``request_id`` and ``received_at`` from each line, keeping the line as the body.

    A line without a valid id gets a negative surrogate id hashed from its file name and line
    number, so identical lines each get a response. A missing timestamp defaults to the file's
    arrival time.
    """
    line = F.col("line_text")
    envelope = F.from_json(
        enforce_parser_limits(line), "request_id string, received_at string"
    )
    surrogate_id = F.xxhash64("file_name", "line_no").bitwiseOR(-(2**63))
    file_time = F.col("delivered_at").cast("timestamp_ntz")
    request_id = F.coalesce(F.col("envelope.request_id").try_cast("long"), surrogate_id)
    received_at = F.coalesce(
        F.col("envelope.received_at").try_cast("timestamp_ntz"), file_time
    )
    requests = lines.filter(F.trim(line) != "").withColumn("envelope", envelope)
    return requests.select(request_id, received_at, line).toDF(*REQUESTS.names)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep the earliest record for each ``request_id``."""
    earliest = F.min(F.struct("received_at", "request_body")).alias("first")
    return requests.groupBy("request_id").agg(earliest).select("request_id", "first.*")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate the requests in a batch or streaming DataFrame.

    ``status`` is ``malformed`` (not a single valid JSON object), ``missing_field`` (a required
    field is absent or null), ``bad_value`` (a required field has the wrong type or is out of range)
    or ``accepted``. Accepted requests get typed columns and ``named_psp``; rejected requests keep
    their raw body.
    """
    typed_columns = {
        "country": _json_string("members.country"),
        "amount": _json_number("members.amount"),
        "secured_3d": _json_number("members.secured_3d"),
        "card": _json_string("members.card"),
        "named_psp": _json_string("members.named_psp"),
    }
    status = F.expr("""
        CASE WHEN members IS NULL THEN 'malformed'
             WHEN members.country IS NULL OR members.amount IS NULL
               OR members.secured_3d IS NULL OR members.card IS NULL THEN 'missing_field'
             WHEN country IS NOT NULL AND abs(amount) < double('inf')
              AND secured_3d IN (0, 1) AND card IS NOT NULL THEN 'accepted'
             ELSE 'bad_value' END
        """)
    return (
        _parse_json_fields(requests)
        .withColumns(typed_columns)
        .withColumn("status", status)
        .withColumn("secured_3d", F.col("secured_3d").try_cast("int"))
        .selectExpr(
            "request_id",
            "received_at",
            "status",
            *(
                f"if(status = 'accepted', {name}, NULL) AS {name}"
                for name in typed_columns
            ),
            "if(status = 'accepted', NULL, request_body) AS request_body",
        )
        .transform(evaluated_once, "request_id")
    )


def _parse_json_fields(requests: DataFrame) -> DataFrame:
    """Add a ``members`` struct of raw field values, null unless the body is a single JSON object.

    ``from_json`` parses ``5`` and ``"5"`` to the same string, so every string in the body,
    including keys, is prefixed first. It also ignores anything after the first value. To detect
    trailing content, the body is wrapped in an array followed by an unprefixed sentinel, which must
    be parsed as the second element.
    """
    fields = REQUIRED_FIELDS | {"named_psp": PROVIDER_FIELD}
    prefixed_body = F.regexp_replace(
        "request_body", _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1'
    )
    safe_body = enforce_parser_limits(F.col("marked"))
    wrapped_body = F.concat(F.lit('{"parts":['), safe_body, F.lit(',{"is_end":true}]}'))
    fields_ddl = ", ".join(
        f"`{_STRING_PREFIX}{field}`: string" for field in fields.values()
    )
    schema = f"parts array<struct<{fields_ddl}, is_end: boolean>>, broken string"
    parsed = requests.withColumn("marked", prefixed_body).select(
        *requests.columns,
        F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS).alias("parsed"),
    )
    fields_sql = ", ".join(
        f"parts[0].`{_STRING_PREFIX}{fields[name]}` AS {name}" for name in fields
    )
    is_single_object = (
        "broken IS NULL AND get(parts, 0) IS NOT NULL AND get(parts, 1).is_end"
    )
    return (
        evaluated_once(parsed, "request_id")
        .select(*requests.columns, "parsed.*")
        .withColumn(
            "members", F.expr(f"if({is_single_object}, struct({fields_sql}), NULL)")
        )
    )


def _json_string(field: str) -> Column:
    return F.expr(
        f"if(startswith({field}, '{_STRING_PREFIX}'), substring({field}, 2), NULL)"
    )


def _json_number(field: str) -> Column:
    return F.expr(f"try_cast({field} AS double)")


def filter_accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(F.col("status") == "accepted").drop(
        "status", "request_body"
    )


def prepare_requests(raw_requests: DataFrame) -> DataFrame:
    """Deduplicate and validate raw requests, and return the accepted ones."""
    return filter_accepted_requests(
        validate_requests(deduplicate_requests(raw_requests))
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, each with its ``reason`` and raw body."""
    return validated.filter(F.col("status") != "accepted").select(
        "request_id", "received_at", F.col("status").alias("reason"), "request_body"
    )


def write_answers(recommendations: DataFrame, path: str) -> None:
    """Write one JSON line per request, with ``request_id`` and the recommended provider."""
    provider = F.col("recommended_psp").alias(RESPONSE_FIELD)
    recommendations.select("request_id", provider).write.json(
        path, ignoreNullFields=False
    )
