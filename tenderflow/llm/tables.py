"""Schemas of the text tables in a data directory."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tenderflow.sources.tables import Table


def _table(name: str, **columns: DataType) -> Table:
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


DOCUMENTS = _table(
    "documents",
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
LABELS = _table("labels", doc_id=LongType(), quality=IntegerType(), toxic=IntegerType())
BENCHMARK = _table("benchmark", item_id=LongType(), text=StringType())
PAGES = _table("pages", page_id=LongType(), url=StringType(), html=StringType())
CONVERSATIONS = _table(
    "conversations",
    conv_id=LongType(),
    turn=LongType(),
    role=StringType(),
    text=StringType(),
)
