"""Declared input contracts and quality thresholds for the raw datasets."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared type names mapped to Spark types.
TYPE_NAMES = {"str": T.StringType(), "int": T.LongType(), "float": T.DoubleType()}


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds applied to every dataset; limits are inclusive."""

    max_null_pct: float = 0.05
    max_duplicate_pct: float = 0.01
    min_row_count: int = 10


@dataclass(frozen=True)
class DatasetContract:
    """Required columns in declared order, with a declared type per column.

    The first required column is the dataset's key for the duplicate check.
    Columns not declared pass through unchanged.
    """

    name: str
    required_columns: tuple[str, ...]
    types: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.required_columns[0]

    def spark_type(self, column: str) -> T.DataType:
        name = self.types.get(column, "str")
        return TYPE_NAMES[name] if name in TYPE_NAMES else T._parse_datatype_string(name)

    @classmethod
    def from_dict(cls, name: str, spec: dict) -> "DatasetContract":
        return cls(name, tuple(spec["required_columns"]), dict(spec.get("types", {})))


TRANSACTIONS_CONTRACT = DatasetContract(
    "transactions",
    ("transaction_id", "household_id", "product_id", "store_id", "transaction_date",
     "quantity", "sales_amount"),
    {"transaction_id": "str", "household_id": "str", "product_id": "str", "store_id": "str",
     "transaction_date": "str", "quantity": "int", "sales_amount": "float"},
)

PRODUCTS_CONTRACT = DatasetContract(
    "products",
    ("product_id", "product_name", "department", "category", "brand", "unit_price"),
    {"product_id": "str", "product_name": "str", "department": "str", "category": "str",
     "brand": "str", "unit_price": "float"},
)

HOUSEHOLDS_CONTRACT = DatasetContract(
    "households",
    ("household_id", "loyalty_tier", "household_size", "zip_code"),
    {"household_id": "str", "loyalty_tier": "str", "household_size": "int", "zip_code": "str"},
)

CONTRACTS = {c.name: c for c in (TRANSACTIONS_CONTRACT, PRODUCTS_CONTRACT, HOUSEHOLDS_CONTRACT)}
