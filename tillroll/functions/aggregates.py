"""Aggregate expressions with the null conventions used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(col: Column | str) -> Column:
    """Sum of non-null values; 0 (not null) when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def first_by_order(value: Column | str, order: Column, skip_nulls: bool = True) -> Column:
    """The value on the earliest row by ``order``; with skip_nulls, the earliest non-null value."""
    v = F.col(value) if isinstance(value, str) else value
    key = F.when(v.isNotNull(), order) if skip_nulls else order
    return F.min_by(v, key)
