"""Contract-checked extraction: required columns, strict casts and quality gates.

All measurements for a dataset are aggregated to one row, and only that row
reaches the driver.  The report form returns the measurements as rows instead of
raising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.errors import DataQualityError, SchemaValidationError
from tillroll.functions.text import null_missing_values
from tillroll.sources.contracts import DatasetContract, QualityPolicy

REPORT_SCHEMA = ("dataset string, check string, column string, observed double, "
                 "threshold double, passed boolean")


def missing_columns(df: DataFrame, contract: DatasetContract) -> list[str]:
    """Required columns absent from ``df`` (case-sensitive), in declared order."""
    present = set(df.columns)
    return [c for c in contract.required_columns if c not in present]


def require_columns(df: DataFrame, contract: DatasetContract) -> None:
    missing = missing_columns(df, contract)
    if missing:
        raise SchemaValidationError(f"{contract.name}: required_columns lacks {', '.join(missing)}")


def _typed_columns(df: DataFrame, contract: DatasetContract) -> dict[str, tuple[Column, Column]]:
    """Per declared non-text column present: (cast value, cast-failure flag)."""
    out = {}
    for name, tname in contract.types.items():
        if name not in df.columns:
            continue
        target = contract.spark_type(name)
        if isinstance(target, T.StringType):
            continue
        src = F.col(name)
        source_type = df.schema[name].dataType
        if isinstance(source_type, T.StringType):
            cast = src.try_cast(target)
        else:
            cast = src.cast(target)
        if isinstance(target, (T.DoubleType, T.FloatType)):
            cast = F.when(~F.isnan(cast), cast)
        failed = src.isNotNull() & cast.isNull()
        if isinstance(target, T.IntegralType):
            # An integer column cannot hold a missing value, so a null fails the cast.
            failed = src.isNull() | cast.isNull()
            if isinstance(source_type, T.FractionalType):
                failed = failed | (cast.cast(source_type) != src)
        out[name] = (cast, failed)
    return out


def typed(df: DataFrame, contract: DatasetContract) -> DataFrame:
    """Null tokens nulled, then declared columns cast; other columns unchanged."""
    df = null_missing_values(df)
    casts = _typed_columns(df, contract)
    return df.select(*[casts[c][0].alias(c) if c in casts else F.col(c) for c in df.columns])


def _measures(df: DataFrame, contract: DatasetContract) -> DataFrame:
    """One aggregate row: n, per-column nulls and cast failures, distinct keys."""
    clean = null_missing_values(df)
    casts = _typed_columns(clean, contract)
    present = [c for c in contract.required_columns if c in clean.columns]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in present]
    aggs += [F.count_if(failed).alias(f"bad__{c}") for c, (_, failed) in casts.items()]
    measures = clean.agg(*aggs)
    if contract.key in clean.columns:
        # Counted apart: beside other measures, each distinct key would carry all of them.  Null is one key.
        keys = clean.select(contract.key).distinct().agg(F.count(F.lit(1)).alias("distinct_key"))
        measures = measures.crossJoin(keys)
    return measures


def quality_report(df: DataFrame, contract: DatasetContract,
                   policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Checks as rows: dataset, check, column, observed, threshold, passed.

    Checks: required_columns, cast (per declared integer or number column),
    row_count, null_ratio (per required column) and duplicate_ratio (key).
    """
    missing = missing_columns(df, contract)
    m = _measures(df, contract)
    casts = _typed_columns(null_missing_values(df), contract)
    n = F.col("n").cast("double")

    def row(check: str, column: str | None, observed: Column, threshold: float) -> Column:
        return F.struct(F.lit(contract.name).alias("dataset"), F.lit(check).alias("check"),
                        F.lit(column).cast("string").alias("column"),
                        observed.cast("double").alias("observed"),
                        F.lit(float(threshold)).alias("threshold"))

    rows = [row("required_columns", None, F.lit(len(missing)), 0)]
    rows += [row("cast", c, F.col(f"bad__{c}"), 0) for c in casts]
    rows.append(row("row_count", None, F.col("n"), policy.min_row_count))
    for c in contract.required_columns:
        observed = (F.try_divide(F.col(f"null__{c}").cast("double"), n)
                    if c not in missing else F.lit(None))
        rows.append(row("null_ratio", c, observed, policy.max_null_pct))
    dup = (F.try_divide(n - F.col("distinct_key"), n)
           if contract.key not in missing else F.lit(None))
    rows.append(row("duplicate_ratio", contract.key, dup, policy.max_duplicate_pct))
    report = m.select(F.inline(F.array(*rows)))
    passed = (F.when(F.col("check") == "row_count", F.col("observed") >= F.col("threshold"))
              .otherwise(F.col("observed") <= F.col("threshold")))
    return report.withColumn("passed", F.coalesce(passed, F.lit(False)))


def _failure(row: Row) -> Exception:
    """The error for a failed row of the quality report."""
    kind = SchemaValidationError if row.check in ("required_columns", "cast") else DataQualityError
    subject = f"{row.dataset}.{row.column}" if row.column else row.dataset
    return kind(f"{subject}: {row.check} is {row.observed:g}, limit {row.threshold:g}")


def validated_extract(df: DataFrame, contract: DatasetContract,
                      policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Typed rows of ``df`` if every gate passes; raise on the first failed row of the quality report.

    Missing columns and failed casts are schema errors, the other checks quality errors.  Ratios of an
    empty dataset are unknown and pass.
    """
    require_columns(df, contract)
    for row in quality_report(df, contract, policy).collect():  # one row per check
        if not row.passed and row.observed is not None:
            raise _failure(row)
    return typed(df, contract)


def extract_dataset(spark, raw_dir: str, name: str, contracts: dict,
                    policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Read ``<raw_dir>/<name>.csv`` as text and gate it against its contract.

    The output keeps an ``_ord`` column with file order for first-copy rules.
    A missing file raises FileNotFoundError; a dataset without a contract
    raises SchemaValidationError.
    """
    import os

    from tillroll.sources.csv import read_csv_text

    path = os.path.join(raw_dir, f"{name}.csv")
    df = read_csv_text(spark, path, with_order=True)
    contract = contracts.get(name)
    if contract is None:
        raise SchemaValidationError(f"{name}: no contract")
    return validated_extract(df, contract, policy)
