"""Extraction gates: schema errors before quality errors, inclusive limits, nulls
counting as one key, and the quality report as rows."""

import re

import pytest

from tillroll.errors import DataQualityError, SchemaValidationError
from tillroll.sources import extract
from tillroll.sources.contracts import HOUSEHOLDS_CONTRACT, QualityPolicy

SCHEMA = "household_id string, loyalty_tier string, household_size string, zip_code string"


def _df(spark, n, nulls=0, dups=0, size="2"):
    rows = []
    for i in range(n):
        hid = f"H{i}"
        if i < dups:
            hid = "H0" if i > 0 else hid
        tier = None if i < nulls else "gold"
        rows.append((hid, tier, size, "01234"))
    return spark.createDataFrame(rows, SCHEMA)


def test_missing_column_is_a_schema_error(spark):
    df = _df(spark, 20).drop("zip_code").withColumnRenamed("loyalty_tier", "Loyalty_Tier")
    with pytest.raises(SchemaValidationError, match="loyalty_tier, zip_code"):
        extract.validated_extract(df, HOUSEHOLDS_CONTRACT)


@pytest.mark.parametrize("bad", ["abc", "3.0", None, "NA"])
def test_integer_column_rejects_text_decimals_and_nulls(spark, bad):
    df = _df(spark, 20).union(spark.createDataFrame([("H99", "gold", bad, "1")], SCHEMA))
    with pytest.raises(SchemaValidationError):
        extract.validated_extract(df, HOUSEHOLDS_CONTRACT)


def test_row_count_limit_is_inclusive(spark):
    assert extract.validated_extract(_df(spark, 10), HOUSEHOLDS_CONTRACT).count() == 10
    with pytest.raises(DataQualityError, match="row_count"):
        extract.validated_extract(_df(spark, 9), HOUSEHOLDS_CONTRACT)


def test_null_ratio_limit_is_inclusive(spark):
    extract.validated_extract(_df(spark, 100, nulls=5), HOUSEHOLDS_CONTRACT)
    with pytest.raises(DataQualityError, match="null_ratio"):
        extract.validated_extract(_df(spark, 100, nulls=6), HOUSEHOLDS_CONTRACT)


def test_duplicate_ratio_limit_is_inclusive(spark):
    extract.validated_extract(_df(spark, 100, dups=2), HOUSEHOLDS_CONTRACT)
    with pytest.raises(DataQualityError, match="duplicate_ratio"):
        extract.validated_extract(_df(spark, 100, dups=3), HOUSEHOLDS_CONTRACT)


def test_null_keys_count_as_one_value(spark):
    rows = [(None, "gold", "1", "1")] * 3 + [(f"H{i}", "gold", "1", "1") for i in range(97)]
    report = extract.quality_report(spark.createDataFrame(rows, SCHEMA), HOUSEHOLDS_CONTRACT,
                                    QualityPolicy(max_null_pct=1.0))
    dup = report.where("check = 'duplicate_ratio'").first()
    assert dup["observed"] == pytest.approx(0.02) and not dup["passed"]


def test_keys_are_counted_without_the_other_measures(spark):
    plan = extract.quality_report(_df(spark, 20), HOUSEHOLDS_CONTRACT)._jdf.queryExecution().executedPlan().toString()
    carried = re.findall(r"Aggregate\(keys=\[[^\]]+\], functions=\[([^\]]*)", plan)
    assert carried and not any(carried)


def test_typed_output_keeps_every_row_and_nulls_tokens(spark):
    df = _df(spark, 12).union(spark.createDataFrame([("H0", "NULL", "4", "#N/A")], SCHEMA))
    out = extract.validated_extract(df, HOUSEHOLDS_CONTRACT, QualityPolicy(max_null_pct=0.1,
                                                                             max_duplicate_pct=0.1))
    assert out.count() == 13
    last = out.where("household_size = 4").first()
    assert last["loyalty_tier"] is None and last["zip_code"] is None
    assert dict(out.dtypes)["household_size"] == "bigint"


def test_quality_report_reports_missing_columns_as_failed_rows(spark):
    df = _df(spark, 20).drop("zip_code")
    rows = {(r["check"], r["column"]): r for r in
            extract.quality_report(df, HOUSEHOLDS_CONTRACT).collect()}
    assert rows[("required_columns", None)]["observed"] == 1.0
    assert not rows[("required_columns", None)]["passed"]
    assert rows[("null_ratio", "zip_code")]["observed"] is None
    assert not rows[("null_ratio", "zip_code")]["passed"]
    assert rows[("row_count", None)]["passed"] and rows[("cast", "household_size")]["passed"]
