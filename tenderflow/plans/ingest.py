"""Queries that ingest exports and requests."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs import ingest
from tenderflow.session import new_scratch_dir
from tenderflow.sources.csv_exports import infer_field_types
from tenderflow.sources.tables import EXPORT_LINES, REQUESTS, WORKBOOKS


def convert_workbooks_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook's first sheet to CSV, and return the rows with source metadata."""
    workbooks = WORKBOOKS.read(spark, data_dir)
    published = ingest.convert_workbooks(workbooks, new_scratch_dir(spark, "converted"))
    return published.read("sheet_rows")


_CSV_FIELD_PATTERN = """("([^"]|"")*"|[^,"]+("[^,"]*"[^,"]*)*|),"""

SPLIT_LINES_SQL = f"""
SELECT *, CASE WHEN is_data AND regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN}){{8}}')
          THEN [CASE WHEN text NOT IN ('', 'NA', 'NaN', 'NULL') THEN text END
                FOR text IN [
                    CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                    FOR raw IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)]]
          END AS f
FROM (SELECT *, line_no <> 1 AND coalesce(line_text, '') <> '' AS is_data FROM export_lines)
"""

VALIDATED_LINES_SQL = rf"""
SELECT *, CASE
    WHEN NOT is_data THEN NULL
    WHEN f IS NULL THEN 'fields'
    WHEN try_cast(f[1] AS BIGINT) IS NULL OR NOT regexp_full_match(f[1], '[+-]?\d+') THEN 'row_id'
    WHEN f[2] IS DISTINCT FROM
         strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
      OR f[2] NOT BETWEEN '0001' AND '9999-13' THEN 'tmsp'
    WHEN NOT regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)')
      OR isinf(try_cast(f[4] AS DOUBLE)) THEN 'amount'
    WHEN f[5] NOT IN ('0', '1', '0.0', '1.0') THEN 'success'
    WHEN f[7] NOT IN ('0', '1', '0.0', '1.0') THEN 'secured_3d' END AS reason
FROM ({SPLIT_LINES_SQL})
"""


def load_attempts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the overlapping CSV exports into one validated, deduplicated table of attempts."""
    lines = EXPORT_LINES.read(spark, data_dir)
    return ingest.load_exports(lines, new_scratch_dir(spark, "loaded")).read("attempts")


LOADED_ATTEMPTS_SQL = f"""
SELECT f[1]::BIGINT AS row_id, f[2]::TIMESTAMP AS tmsp, f[3] AS country, f[4]::DOUBLE AS amount,
       f[5][1]::INT AS success, f[6] AS psp, f[7][1]::INT AS secured_3d, f[8] AS card, line_id
FROM ({VALIDATED_LINES_SQL}) WHERE is_data AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY line_id DESC) = 1
"""


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return CSV lines that fail validation, so they can be fixed upstream."""
    lines = EXPORT_LINES.read(spark, data_dir)
    return ingest.quarantine_lines(lines, new_scratch_dir(spark, "checked")).read(
        "rejected_lines"
    )


REJECTED_LINES_SQL = f"""
SELECT line_id, file_name, line_no, reason, line_text
FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in each CSV export to detect schema drift."""
    return infer_field_types(EXPORT_LINES.read(spark, data_dir))


EXPORT_TYPES_SQL = rf"""
SELECT file_name, field_no::INT AS field_no,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '[+-]?\d+(\.\d+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(text) AS filled_count, count(f) - count(text) AS null_count
FROM (SELECT *, f[field_no] AS text
      FROM (SELECT file_name, f, unnest(range(1, 9)) AS field_no FROM ({SPLIT_LINES_SQL})))
GROUP BY file_name, field_no
"""


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request with its validation status and, if accepted, typed fields."""
    requests = REQUESTS.read(spark, data_dir)
    published = ingest.load_requests(requests, new_scratch_dir(spark, "requests"))
    return published.read("requests").drop("named_psp")


PARSED_REQUESTS_SQL = """
WITH objects AS (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_valid(request_body) THEN request_body::JSON END AS body
    FROM scoring_requests
), typed AS (
    SELECT *, [coalesce(json_type(body, '/' || name), 'NULL')
               FOR name IN ['country', 'card', 'amount', '3D_secured']] AS types,
           try_cast(body ->> '/amount' AS DOUBLE) AS amount,
           try_cast(body ->> '/3D_secured' AS DOUBLE) AS flag
    FROM objects
), judged AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN list_contains(types, 'NULL') THEN 'missing_field'
        WHEN types[1:2] = ['VARCHAR', 'VARCHAR']
         AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], types[3:4])
         AND isfinite(amount) AND flag IN (0, 1) THEN 'accepted'
        ELSE 'bad_value' END AS status
    FROM typed
)
SELECT request_id, received_at, status,
       CASE WHEN status = 'accepted' THEN body ->> '/country' END AS country,
       CASE WHEN status = 'accepted' THEN amount END AS amount,
       CASE WHEN status = 'accepted' THEN flag::INT END AS secured_3d,
       CASE WHEN status = 'accepted' THEN body ->> '/card' END AS card
FROM judged
"""

ACCEPTED_REQUESTS_SQL = (
    f"SELECT * FROM ({PARSED_REQUESTS_SQL}) WHERE status = 'accepted'"
)
