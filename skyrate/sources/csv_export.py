"""Gzip CSV export that round-trips every value exactly.

Settings shared by the writer and the reader: header, ';' separator, '"'
quoting with quotes escaped by doubling, NULL written as ``\\N`` so that it
stays distinct from '', and no trimming of edge white space. The reader
uses ``multiLine`` so values holding newlines or CRLF come back whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for NULL; no text has this control character, and the export fails if one equals the mark.
NULL_MARK = "\u0001N"

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv_gzip(df: DataFrame, path: str, mode: str = "ignore") -> None:
    """Write ``df`` as gzip CSV. With ``mode='ignore'`` an existing folder is left untouched."""
    checked = {
        f.name: F.when(F.col(f"`{f.name}`") == NULL_MARK, F.raise_error(F.lit(f"{f.name} holds the mark for NULL"))).otherwise(F.col(f"`{f.name}`"))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    df.withColumns(checked).write.mode(mode).options(**CSV_OPTIONS).option("compression", "gzip").option("quoteAll", "true").csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv_gzip`` back with its original types."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
    return reader.csv(path)
