"""The daily refresh from headed CSV files, with the hand-made delivery."""

import os
import tempfile

import pytest

from tests.test_edge_fixture import HOUSEHOLDS, PRODUCTS, TRANSACTIONS
from tillroll.errors import SchemaValidationError
from tillroll.plans import jobs
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import extract
from tillroll.sources.contracts import CONTRACTS, QualityPolicy

# The delivery breaks the default gates on purpose, so the limits are relaxed.
LOOSE = QualityPolicy(max_null_pct=1.0, max_duplicate_pct=1.0, min_row_count=1)


@pytest.fixture()
def raw_dir():
    d = tempfile.mkdtemp(prefix="tillroll-raw-")
    for name, text in (("transactions", TRANSACTIONS), ("products", PRODUCTS),
                       ("households", HOUSEHOLDS)):
        with open(os.path.join(d, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return d


def test_refresh_from_csv_matches_hand_results(spark, raw_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillroll-csvwh-"))
    out = jobs.refresh_from_csv(spark, raw_dir, wh, LOOSE)
    assert out.rows == {"transactions_clean": 7, "baskets": 4, "household_summary": 3}
    fav = {r["household_id"]: r["favorite_store"] for r in wh.read("household_summary").collect()}
    assert fav == {"H1": "S10", "H2": "S2", "H9": None}
    assert "_ord" not in wh.read("transactions_clean").columns


def test_missing_file_and_missing_contract(spark, raw_dir):
    with pytest.raises(FileNotFoundError):
        extract.extract_dataset(spark, raw_dir, "stores", {"stores": CONTRACTS["households"]})
    with pytest.raises(SchemaValidationError, match="no contract"):
        extract.extract_dataset(spark, raw_dir, "transactions", {}, LOOSE)


def test_default_gates_reject_the_delivery(spark, raw_dir):
    from tillroll.errors import DataQualityError
    with pytest.raises(DataQualityError):
        extract.extract_dataset(spark, raw_dir, "transactions", {"transactions":
                                                                 CONTRACTS["transactions"]})
