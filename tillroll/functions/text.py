"""Text handling: missing-value tokens and Unicode white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact cell values that raw files use for a missing value (the common CSV
# reader defaults).  A cell equal to one of these, untrimmed, reads as null.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)

# Every character Python's str.isspace() accepts (29 code points), so that
# trimming removes tabs, no-break spaces, em spaces and the like, not only ' '.
UNICODE_WHITESPACE: str = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def null_token(col: Column) -> Column:
    """Null when the value is one of NULL_TOKENS, else the value unchanged."""
    return F.when(~col.isin(*NULL_TOKENS), col)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def null_missing_values(df: DataFrame) -> DataFrame:
    """Turn null tokens in text columns and NaN in floating columns into null.

    The column order and types are kept; this is the first step of every
    reader of raw data.
    """
    text = set(string_columns(df))
    floats = set(floating_columns(df))
    if not text and not floats:
        return df
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in text:
            c = null_token(c).alias(name)
        elif name in floats:
            c = F.when(~F.isnan(c), c).alias(name)
        cols.append(c)
    return df.select(*cols)


def strip_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip Unicode white space from the given (default: all) text columns."""
    targets = set(string_columns(df) if columns is None else columns)
    return df.select(*[strip_unicode(F.col(c)).alias(c) if c in targets else F.col(c)
                       for c in df.columns])
