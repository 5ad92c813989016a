"""A small hand-made delivery exercising the cleaning, ordering and tie rules.

File order is source order here (line_no), spaces are significant, and the
expected baskets and households were worked out by hand from the rules.
"""

import csv
import datetime as dt
import io

import pytest

from tillroll.functions.text import NULL_TOKENS
from tillroll.operators import cleaning, enrichment, rollups

TRANSACTIONS = """transaction_id,household_id,product_id,store_id,transaction_date,quantity,sales_amount
T01,H1,P1,S2,2024-01-05,2,7.00
T01,H1,P2,S9,2024-01-05,9,99.00
T02,H1,P2,S10,01/05/2024,1,4.00
T03,H1,P1,,2024/01/06,-1,-3.50
T04,H1,P9,S10,"Jan 6, 2024",3,6.00
T05,,P1,S2,2024-01-07,1,3.50
T05,H2,P1,S2,2024-01-07,1,3.50
T06,H2,P1,S2,not-a-date,1,3.50
T07, H2 ,P3,S2,2024-01-07,1,NA
T08,H9,P2,,2024-01-08,2,8.00
 T08,H9,P2,,2024-01-08,1,4.00
,H1,P1,S2,2024-01-09,1,3.50
,H1,P1,S2,2024-01-09,1,3.50
"""

PRODUCTS = """product_id,product_name,department,category,brand,unit_price
P1,Milk, dairy ,milk,acme,3.50
P1,Milk v2,frozen,milk,acme,9.99
P2,Bread,bakery,bread,acme,4.00
P3,Mystery,,misc,acme,-1.00
P4,,bakery,bread,acme,2.00
 P9,Padded key,produce,fruit,acme,2.00
"""

HOUSEHOLDS = """household_id,loyalty_tier,household_size,zip_code
H1, gold ,3,01234
H1,silver,2,01234
H2,Silver,0,45202
H3,bronze,4,45202
"""


def _rows(text, casts):
    out = []
    for i, rec in enumerate(csv.DictReader(io.StringIO(text)), start=1):
        row = {}
        for k, v in rec.items():
            v = None if v in NULL_TOKENS else v
            row[k] = casts[k](v) if (k in casts and v is not None) else v
        row["line_no"] = i
        out.append(row)
    return out


@pytest.fixture(scope="module")
def frames(spark):
    t = spark.createDataFrame(
        _rows(TRANSACTIONS, {"quantity": int, "sales_amount": float}),
        "transaction_id string, household_id string, product_id string, store_id string, "
        "transaction_date string, quantity bigint, sales_amount double, line_no bigint")
    p = spark.createDataFrame(
        _rows(PRODUCTS, {"unit_price": float}),
        "product_id string, product_name string, department string, category string, "
        "brand string, unit_price double, line_no bigint")
    h = spark.createDataFrame(
        _rows(HOUSEHOLDS, {"household_size": int}),
        "household_id string, loyalty_tier string, household_size bigint, zip_code string, "
        "line_no bigint")
    order = ("line_no",)
    clean = cleaning.clean_transactions(t, order=order)
    enriched = enrichment.enrich_transactions(clean, cleaning.clean_products(p, order))
    baskets = rollups.basket_summary(enriched, order=order)
    summary = rollups.household_summary(baskets, cleaning.clean_households(h, order))
    return t, clean, enriched, baskets, summary


def test_cleaning_order_of_steps(frames):
    t, clean, enriched, _, _ = frames
    ids = sorted(r["transaction_id"] for r in clean.collect())
    # T05's first copy lacks a household, so T05 is lost; T06 has no readable date;
    # " T08" survives deduplication as its own id and equals "T08" once trimmed.
    assert ids == ["T01", "T02", "T03", "T04", "T07", "T08", "T08"]
    assert enriched.count() == clean.count()
    t03 = [r for r in clean.collect() if r["transaction_id"] == "T03"][0]
    assert t03["quantity"] == 0 and t03["sales_amount"] == 0.0
    null_dept = sorted(r["transaction_id"] for r in enriched.where("department is null").collect())
    assert null_dept == ["T04", "T07"]


def test_baskets_match_hand_results(frames):
    _, _, _, baskets, _ = frames
    got = {r["basket_id"]: r.asDict() for r in baskets.collect()}
    d = dt.date
    expected = {
        "H1_2024-01-05": ("H1", d(2024, 1, 5), "S2", 3, 2, 11.0, 5.5, 2, 2),
        "H1_2024-01-06": ("H1", d(2024, 1, 6), "S10", 3, 2, 6.0, 3.0, 1, 1),
        "H2_2024-01-07": ("H2", d(2024, 1, 7), "S2", 1, 1, 0.0, None, 0, 1),
        "H9_2024-01-08": ("H9", d(2024, 1, 8), None, 3, 1, 12.0, 6.0, 1, 1),
    }
    assert set(got) == set(expected)
    cols = ["household_id", "transaction_date", "store_id", "item_count", "unique_products",
            "total_spend", "avg_item_price", "departments_visited", "category_breadth"]
    for key, values in expected.items():
        assert tuple(got[key][c] for c in cols) == values, key


def test_household_summary_matches_hand_results(frames):
    _, _, _, _, summary = frames
    got = {r["household_id"]: r.asDict() for r in summary.collect()}
    d = dt.date
    expected = {
        "H1": (2, 17.0, 3.0, 8.5, "S10", d(2024, 1, 5), d(2024, 1, 6), 1, "GOLD", 3),
        "H2": (1, 0.0, 1.0, 0.0, "S2", d(2024, 1, 7), d(2024, 1, 7), 0, "SILVER", 1),
        "H9": (1, 12.0, 3.0, 12.0, None, d(2024, 1, 8), d(2024, 1, 8), 0, None, None),
    }
    cols = ["total_trips", "total_spend", "avg_basket_size", "avg_basket_spend", "favorite_store",
            "first_visit", "last_visit", "days_active", "loyalty_tier", "household_size"]
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert tuple(got[key][c] for c in cols) == values, key


def test_rejected_and_kept_lines_account_for_all_input(frames, spark):
    t = frames[0]
    from tillroll.operators.cleaning import transaction_dispositions
    reasons = {}
    for r in transaction_dispositions(t, ("line_no",)).collect():
        reasons[r["line_no"]] = r["reason"]
    assert reasons[2] == "duplicate_id" and reasons[6] == "missing_key"
    assert reasons[7] == "duplicate_id" and reasons[8] == "bad_date"
    assert reasons[12] == "missing_key" and reasons[13] == "duplicate_id"
    kept = [k for k, v in reasons.items() if v is None]
    assert len(kept) == frames[1].count()
