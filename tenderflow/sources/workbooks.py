"""Read Excel exports of payment attempts.

Spark has no built-in Excel data source, so files are parsed in Python, in parallel across tasks.
The format limits a sheet to about a million rows, which bounds the work per file for a task.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderflow.functions.clock import parse_timestamp
from tenderflow.operators.ordering import add_global_row_number
from tenderflow.schemas import ATTEMPT_COLUMNS
from tenderflow.session import broadcast_if_small, materialize, get_shuffle_partitions
from tenderflow.sources import xlsx

# Serialize the parser with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_RAW_ROWS_SCHEMA = (
    "file_id bigint, file_name string, error string, sheet_row bigint, "
    "cells array<struct<kind: string, text: string>>"
)
_ROWS_PER_BATCH = 10_000
_SECONDS_PER_DAY = 86_400


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ``.xlsx`` files, assigning ``file_id`` by modification time, then path."""
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.[xX][lL][sS][xX]"
    )
    contents = files.selectExpr(
        "modificationTime", "_metadata.file_path AS file_name", "content AS file_bytes"
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so that they are
    # reported as unreadable.
    paths = pa.array(
        (uri.replace(":///", ":/", 1) for uri in files.inputFiles()), pa.string()
    )
    file_names = spark.createDataFrame(pa.table({"file_name": paths}))
    empty_files = file_names.join(contents, "file_name", "anti")
    contents = contents.unionByName(
        empty_files.withColumn("file_bytes", F.lit(b"")), allowMissingColumns=True
    )

    listing = materialize(
        contents.select("modificationTime", "file_name"), "workbook-listing"
    )
    file_ids = add_global_row_number(listing, listing.columns, "file_id").select(
        "file_id", "file_name"
    )
    joined = contents.join(broadcast_if_small(file_ids), "file_name")
    return joined.select("file_id", "file_name", "file_bytes")


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return a typed row per sheet row below the header, and an ``error`` row per unreadable file.

    Values that do not match their column's type, such as text in ``amount``, become null.
    """
    schema = StructType.fromDDL(_RAW_ROWS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_file(file: dict) -> list[pa.RecordBatch]:
        """Parse one file, buffering rows as Arrow batches so a failure emits no partial output."""
        sheet = xlsx.iter_first_sheet_rows(file.pop("file_bytes"), len(ATTEMPT_COLUMNS))
        rows = (
            {**file, "sheet_row": row_no, "cells": cells}
            for row_no, cells in sheet
            if row_no > 1
        )
        record_batches = []
        try:
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                record_batches.append(pa.RecordBatch.from_pylist(chunk, arrow_schema))
        except xlsx.READ_ERRORS as error:
            error_row = {**file, "error": f"{type(error).__name__}: {error}"}
            return [pa.RecordBatch.from_pylist([error_row], arrow_schema)]
        return record_batches

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from parse_file(batch.slice(index, 1).to_pylist()[0])

    # Parsing costs far more than shuffling the compressed bytes, so always repartition first.
    files = workbooks.select("file_id", "file_name", "file_bytes")
    files = files.repartition(get_shuffle_partitions(files.sparkSession), "file_id")
    raw_cells = {
        name: F.get("cells", index) for index, name in enumerate(ATTEMPT_COLUMNS)
    }
    return files.mapInArrow(parse_partition, schema).select(
        "file_id",
        "file_name",
        "error",
        "sheet_row",
        _parse_integer(raw_cells["row_id"], "long").alias("row_id"),
        _parse_timestamp(raw_cells["tmsp"]).alias("tmsp"),
        _get_text_if_kind(raw_cells["country"], "text").alias("country"),
        _parse_number(raw_cells["amount"]).alias("amount"),
        _parse_integer(raw_cells["success"], "int").alias("success"),
        _get_text_if_kind(raw_cells["psp"], "text").alias("psp"),
        _parse_integer(raw_cells["secured_3d"], "int").alias("secured_3d"),
        _get_text_if_kind(raw_cells["card"], "text").alias("card"),
    )


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Return the attempts from readable files, each with its ``file_id`` and ``sheet_row``."""
    return decoded.where(F.col("error").isNull()).drop("file_name", "error")


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their error messages."""
    return decoded.where(F.col("error").isNotNull()).select(
        "file_id", "file_name", "error"
    )


def _get_text_if_kind(cell: Column, kind: str) -> Column:
    return F.when(cell["kind"] == kind, cell["text"])


def _parse_number(cell: Column) -> Column:
    number = _get_text_if_kind(cell, "number").try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _parse_integer(cell: Column, data_type: str) -> Column:
    number = _get_text_if_kind(cell, "number").try_cast("decimal(38,18)")
    return F.when(number % 1 == 0, number.try_cast(data_type))


def _parse_timestamp(cell: Column) -> Column:
    """Parse a timestamp from a date cell (rounded to the nearest second) or a text cell."""

    def add_days(epoch: str, days: Column) -> Column:
        seconds = F.floor(F.when(days.between(0, 3e6), days) * _SECONDS_PER_DAY + 0.5)
        return F.timestamp_add("SECOND", seconds, F.lit(epoch).cast("timestamp_ntz"))

    kind, text = cell["kind"], cell["text"]
    days = text.try_cast("double")
    # Excel's 1900 date system includes the nonexistent 29 February 1900 as day 60.
    adjusted_days = F.when(days >= 61, days - 1).when((days >= 1) & (days < 60), days)
    half_up = text.try_cast("timestamp_ntz") + F.expr("INTERVAL 0.5 SECONDS")
    timestamp = (
        F.when(kind == "days_1900", add_days("1899-12-31", adjusted_days))
        .when(kind == "days_1904", add_days("1904-01-01", days))
        .when(kind == "text", parse_timestamp(text))
        .when(
            kind == "iso_date",
            parse_timestamp(F.substring_index(half_up.cast("string"), ".", 1)),
        )
    )
    return F.when(F.year(timestamp) <= 9999, timestamp)
