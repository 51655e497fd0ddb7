"""Readers for the source tables, in Parquet or CSV, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from edgewise.sources.schemas import TABLE_SCHEMAS


#: Stands for an unquoted empty field while a file is parsed; the default would turn empty text into null, too.
_NOTHING = "\0nothing\0"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet source table with its declared schema.

    Column pruning and filter pushdown still apply: callers select and filter
    afterwards and Catalyst pushes both into the scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header line as the typed columns of ``schema``, which the header must name.

    Text stays exactly as it is, quoted line breaks included; unquoted nothing is null and
    ``""`` is empty text. Blanks around other values do not matter, times without a zone
    are UTC, and a value that is not of its column's type fails the read. A file is read by
    one task, since quoted text may hold line breaks.
    """
    fields = StructType.fromDDL(schema).fields
    text = StructType([StructField(f.name, StringType()) for f in fields])
    raw = (
        spark.read.schema(text)
        .options(header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', lineSep="\n", nullValue=_NOTHING, mode="FAILFAST")
        .csv(path)
    )
    return raw.select(*[_typed(f).alias(f.name) for f in fields])


def _typed(field: StructField) -> Column:
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return text
    value = F.regexp_replace(text, r"^\s+|\s+$", "")
    if isinstance(field.dataType, TimestampType):
        value = F.when(value.rlike(r"(Z|[+-]\d\d:?\d\d)$"), value).otherwise(F.concat(value, F.lit("Z")))
    unreadable = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text))
    return F.when(text.isNotNull(), F.coalesce(value.try_cast(field.dataType), unreadable.cast(field.dataType)))
