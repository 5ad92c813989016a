"""Cleaning of raw transaction lines, the product catalog and the household roster.

Order matters and follows the documented rules: deduplication runs before the
null and date filters (an invalid first copy loses its key), and text is
trimmed last (so ``"T1"`` and ``" T1"`` both survive deduplication).
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.functions.text import null_missing_values, strip_text_columns, strip_unicode
from tillroll.session import split_repeated
from tillroll.sources.tables import CATALOG_ORDER, ROSTER_ORDER, TXN_ORDER

TXN_KEYS = ("transaction_id", "household_id", "product_id")


def keep_first(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """First row per ``key`` by ``order``; null keys form one group.

    ``row_number() == 1`` lets Spark apply a group limit on both sides of the
    shuffle, so a hot key is cut to one row per map task before it moves.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def keep_first_in_place(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """keep_first for large tables in which few keys repeat.

    Only rows of repeated keys are moved and compared.  All others stay where they are read, in their order, which
    later groupings and files profit from.  The input is read three times.
    """
    repeated, single = split_repeated(df, key)
    first = keep_first(repeated, key, order)
    return first if single is None else first.unionByName(single)


def floor_columns(df: DataFrame, columns: dict[str, float | int]) -> DataFrame:
    """Values below each column's lower bound become that bound; null stays null."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in columns:
            lo = F.lit(columns[c]).cast(types[c])
            out.append(F.when(F.col(c) < lo, lo).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def deduplicated_transactions(raw: DataFrame, order: tuple[str, ...] = TXN_ORDER) -> DataFrame:
    """Null tokens nulled, then the first line per exact transaction_id.

    Lines without a transaction id are left out here: whichever of them would
    come first is dropped by the key filter that follows anyway.
    """
    df = null_missing_values(raw)
    return keep_first(df.where(F.col("transaction_id").isNotNull()), "transaction_id", order)


def first_lines(raw: DataFrame, order: tuple[str, ...] = TXN_ORDER, in_place: bool = False) -> DataFrame:
    """The first line per exact transaction_id with its date parsed, and whether it is complete.

    ``_keyed``: it has every key; ``_dated``: it also has a readable date.
    """
    df = null_missing_values(raw).where(F.col("transaction_id").isNotNull())
    keyed = reduce(operator.and_, [F.col(k).isNotNull() for k in TXN_KEYS])
    df = df.withColumns({"transaction_date": parse_date(F.col("transaction_date")), "_keyed": keyed})
    df = df.withColumn("_dated", F.col("_keyed") & F.col("transaction_date").isNotNull())
    return (keep_first_in_place if in_place else keep_first)(df, "transaction_id", order)


def with_keys(df: DataFrame) -> DataFrame:
    return df.na.drop(subset=list(TXN_KEYS))


def with_dates(df: DataFrame) -> DataFrame:
    """transaction_date parsed to a date; lines with no readable date dropped."""
    return (df.withColumn("transaction_date", parse_date(F.col("transaction_date")))
              .where(F.col("transaction_date").isNotNull()))


def clean_transactions(raw: DataFrame, floor_negatives: bool = True,
                       order: tuple[str, ...] = TXN_ORDER, in_place: bool = False) -> DataFrame:
    """Clean raw transaction lines.

    1. null tokens and NaN amounts become null;
    2. the first line per exact transaction_id in source order is kept;
    3. lines missing transaction, household or product id are dropped;
    4. transaction_date is read with the accepted patterns; unreadable lines go;
    5. negative quantity and sales_amount become 0 (skipped with
       ``floor_negatives=False`` for return reporting);
    6. leading and trailing Unicode white space is removed from all text.

    The date and whether steps 3 and 4 keep a line are worked out before lines
    meet their copies, so reports that name no household or product never sort
    or shuffle those ids.  ``in_place`` suits jobs that store whole lines: see
    keep_first_in_place.
    """
    df = first_lines(raw, order, in_place).where("_dated").drop("_keyed", "_dated")
    if floor_negatives:
        df = floor_columns(df, {"quantity": 0, "sales_amount": 0.0})
    return strip_text_columns(df)


def transaction_dispositions(raw: DataFrame, order: tuple[str, ...] = TXN_ORDER) -> DataFrame:
    """Every raw line with the reason cleaning drops it, null when it is kept.

    Reasons, first applicable wins: ``duplicate_id`` (an earlier line in source
    order has the same exact id; null ids count as one id), ``missing_key`` and
    ``bad_date``.  The first line per id is found with a partially aggregated
    minimum, so a hot id (or the null id) never lands in one task whole.
    Identical copies of a line are told apart by a copy index.
    """
    df = null_missing_values(raw)
    order_struct = F.struct(*[F.col(c) for c in order])
    copies = Window.partitionBy(*order).orderBy(*[F.col(c) for c in order])
    df = df.withColumn("_copy", F.row_number().over(copies))
    named, unnamed = (df.where(F.col("transaction_id").isNotNull()), df.where(F.col("transaction_id").isNull()))
    firsts = named.groupBy("transaction_id").agg(F.min(order_struct).alias("_first"))
    # Lines without an id are compared with their single first line, so they never share a join key.
    one = unnamed.agg(F.min(order_struct).alias("_first"))
    joined = named.join(firsts, "transaction_id").unionByName(unnamed.join(F.broadcast(one)))
    is_first = (order_struct == F.col("_first")) & (F.col("_copy") == 1)
    reason = F.when(~is_first, F.lit("duplicate_id")).otherwise(_incomplete())
    return joined.select(*[F.col(c) for c in raw.columns], reason.alias("reason"))


def _incomplete() -> Column:
    """Why cleaning drops a line that is the first of its id; null when it is kept."""
    keys_missing = reduce(operator.or_, [F.col(k).isNull() for k in TXN_KEYS])
    return (F.when(keys_missing, F.lit("missing_key"))
             .when(parse_date(F.col("transaction_date")).isNull(), F.lit("bad_date")))


def rejected_lines(raw: DataFrame, order: tuple[str, ...] = TXN_ORDER, in_place: bool = False) -> DataFrame:
    """Raw lines (null tokens nulled) that clean_transactions drops, with the reason.

    ``in_place`` compares only lines whose id repeats, as in keep_first_in_place.
    """
    single = None
    if in_place:
        raw, single = split_repeated(null_missing_values(raw), "transaction_id")
    lines = transaction_dispositions(raw, order)
    if single is not None:
        lines = lines.unionByName(single.withColumn("reason", _incomplete()))
    return lines.where(F.col("reason").isNotNull())


def clean_products(raw: DataFrame, order: tuple[str, ...] = CATALOG_ORDER) -> DataFrame:
    """Product dimension: first row per exact product_id, labels normalised.

    Rows missing product_id or product_name are dropped after deduplication;
    department, category and brand are trimmed and upper-cased; negative prices
    become 0.  Ids are not trimmed, so a padded id is an id of its own.
    """
    df = null_missing_values(raw)
    df = keep_first(df, "product_id", order).na.drop(subset=["product_id", "product_name"])
    labels = {c: F.upper(strip_unicode(F.col(c))) for c in ("department", "category", "brand")
              if c in df.columns}
    df = floor_columns(df.withColumns(labels), {"unit_price": 0.0})
    cols = ["product_id", "product_name", "department", "category", "subcategory", "brand",
            "unit_price"]
    return df.select(*[c for c in cols if c in df.columns])


def clean_households(raw: DataFrame, order: tuple[str, ...] = ROSTER_ORDER) -> DataFrame:
    """Household dimension: first row per exact household_id, tier normalised.

    loyalty_tier is trimmed and upper-cased; household_size below 1 becomes 1;
    zip_code is kept as delivered.
    """
    df = null_missing_values(raw)
    df = keep_first(df, "household_id", order).na.drop(subset=["household_id"])
    df = floor_columns(df.withColumn("loyalty_tier", F.upper(strip_unicode(F.col("loyalty_tier")))),
                {"household_size": 1})
    return df.select("household_id", "loyalty_tier", "household_size", "zip_code")
