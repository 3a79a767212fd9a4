"""Delimited text deliveries of the export that read back as the same rows.

Rows are written as UTF-8 CSV with a header, one folder per facility. The
options keep values exact: surrounding whitespace is not trimmed, quotes and
backslashes are escaped, values may span lines, NULL is an empty field and ''
is a quoted empty field. On reading, a quoted empty field is first mapped to a
NUL-character marker (no export value holds a NUL) and then back to '', since
the CSV reader would otherwise read both as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EMPTY_MARK = "\u0000"
_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\\",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_COMMON, "emptyValue": '""'}
READ_OPTIONS = {**_COMMON, "emptyValue": _EMPTY_MARK}


def write_text(df: DataFrame, path: str, partition_by: str | None = "hospcode", mode: str = "overwrite") -> None:
    """Write rows as delimited text, one sub-folder per value of ``partition_by``."""
    w = df.write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def read_text(spark: SparkSession, path: str, columns: tuple[str, ...],
              partition_by: str | None = "hospcode") -> DataFrame:
    """Read text written by ``write_text``: every column as text, in ``columns``
    order, NULL and '' kept apart."""
    file_cols = [c for c in columns if c != partition_by]
    fields = [T.StructField(c, T.StringType(), True) for c in file_cols]
    if partition_by:
        fields.append(T.StructField(partition_by, T.StringType(), True))
    df = spark.read.schema(T.StructType(fields)).options(**READ_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns
    ])
