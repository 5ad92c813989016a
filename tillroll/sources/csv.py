"""Headed CSV files: writing raw text faithfully, reading it back as text, and
inferring column types from every value.

The dialect is comma-separated with double-quote quoting and doubled quotes
inside values.  White space is significant: neither the writer nor the reader
trims, so tabs, no-break and em spaces survive a round trip.  Files are read
with ``multiLine`` so that quoted line breaks survive too; each output file
is still read by its own task.
"""

from __future__ import annotations

import errno
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import NULL_TOKENS, null_token

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# A file with quoted line breaks is read whole by one task, so no file holds more rows than this.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as headed CSV files under ``path`` (nulls as empty fields), each of bounded length."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


ORDER_COLUMN = "_ord"


def read_csv_text(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """Read headed CSV with every column as text and null tokens nulled.

    With ``with_order`` an ``_ord`` column records file order (file path, then
    position in the file), taken at the scan before anything can reorder rows.
    A missing path raises FileNotFoundError, as a missing raw file should.
    """
    try:
        df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
              .option("mode", "FAILFAST").csv(path))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(errno.ENOENT, os.strerror(errno.ENOENT), path) from exc
        raise
    cols = [null_token(F.col(c)).alias(c) for c in df.columns]
    if with_order:
        # Each file is one split when reading multi-line CSV, so the id grows in file order.
        cols.append(F.struct(F.col("_metadata.file_path").alias("file"),
                             F.monotonically_increasing_id().alias("row")).alias(ORDER_COLUMN))
    return df.select(*cols)


_INT = r"^[+-]?[0-9]+\z"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_column_types(df: DataFrame) -> DataFrame:
    """Per column of a text DataFrame: position, name and the narrowest type of all its values.

    'bigint' when every value is an optional sign and digits that fit 64 bits,
    else 'double' when every value is a decimal or exponent number, else
    'string'; null tokens are ignored and a column with no values is 'string'.
    One aggregation pass covers every column.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = null_token(F.col(c).cast("string"))
        is_int = v.rlike(_INT) & v.try_cast("bigint").isNotNull()
        aggs += [F.count(v).alias(f"n{i}"), F.count_if(is_int).alias(f"i{i}"),
                 F.count_if(v.rlike(_NUM)).alias(f"d{i}")]
    row = df.agg(*aggs)

    def kind(i: int):
        n, ints, nums = F.col(f"n{i}"), F.col(f"i{i}"), F.col(f"d{i}")
        return (F.when((n > 0) & (ints == n), F.lit("bigint"))
                 .when((n > 0) & (nums == n), F.lit("double"))
                 .otherwise(F.lit("string")))

    return row.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 kind(i).alias("inferred_type"))
        for i, c in enumerate(df.columns)])))


__all__ = ["CSV_OPTIONS", "NULL_TOKENS", "write_csv", "read_csv_text", "infer_column_types"]
