"""Queries without one exact answer, checked by their laws or against brute force."""

import itertools
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import models
from tillroll.plans import core, reports


def test_segments_are_a_kmeans_fixed_point(spark, sf_small):
    seg = {r["household_id"]: r["segment"] for r in reports.household_segments(spark, sf_small)
           .collect()}
    feats = models.standardized_features(core.household_summary(spark, sf_small)).toPandas()
    feats["segment"] = feats["household_id"].map(seg)
    names = ["f0", "f1", "f2"]
    assert sorted(feats["segment"].unique()) == [0, 1, 2, 3, 4]
    means = feats.groupby("segment")[names].mean()
    for _, row in feats.iterrows():
        d = ((means - row[names].astype(float)) ** 2).sum(axis=1)
        assert d[row["segment"]] <= d.min() + 1e-6


def test_standardised_features_have_unit_population_deviation(spark, sf_small):
    f = models.standardized_features(core.household_summary(spark, sf_small)).toPandas()
    for n in ("f0", "f1", "f2"):
        assert abs(f[n].mean()) < 1e-9 and abs(f[n].std(ddof=0) - 1) < 1e-9


def test_forecast_matches_brute_force(spark, sf_small):
    got = reports.household_spend_forecast(spark, sf_small).toPandas().set_index("household_id")
    weekly = reports.household_weekly(spark, sf_small).toPandas()
    last = weekly["week_start"].max()
    alpha = 0.3
    for hid, g in weekly.groupby("household_id"):
        first = g["week_start"].min()
        n = (last - first).days // 7 + 1
        spend = {w: s for w, s in zip(g["week_start"], g["spend"])}
        series = [spend.get(first + pd.Timedelta(days=7 * i).to_pytimedelta(), 0.0)
                  for i in range(n)]
        weights = [(1 - alpha) ** (n - 1 - i) for i in range(n)]
        expected = sum(w * x for w, x in zip(weights, series)) / sum(weights)
        assert got.loc[hid, "forecast_spend"] == pytest.approx(expected, rel=1e-9, abs=1e-9)
        assert got.loc[hid, "weeks_observed"] == n


def _receipts(spark, data_dir):
    tc = core.transactions_clean(spark, data_dir).where("order_id is not null")
    pdf = tc.select("order_id", "product_id").distinct().toPandas()
    return [frozenset(g) for _, g in pdf.groupby("order_id")["product_id"]]


def test_frequent_itemsets_match_brute_force_and_are_closed(spark, sf_small):
    receipts = _receipts(spark, sf_small)
    n = len(receipts)
    got = {tuple(r["items"]): r for r in reports.frequent_itemsets(spark, sf_small).collect()}
    need = 0.001 * n
    for size in (1, 2, 3):
        counts = Counter()
        for r in receipts:
            for combo in itertools.combinations(sorted(r), size):
                counts[combo] += 1
        expected = {k: v for k, v in counts.items() if v >= need}
        listed = {k: v["receipts"] for k, v in got.items() if len(k) == size}
        assert listed == expected
    for items, row in got.items():
        assert list(items) == sorted(items) and row["size"] == len(items)
        assert row["support"] == pytest.approx(row["receipts"] / n)
        for sub in itertools.combinations(items, len(items) - 1):
            assert not sub or sub in got


def test_association_rules_follow_from_itemsets(spark, sf_small):
    sets = {tuple(r["items"]): r for r in reports.frequent_itemsets(spark, sf_small).collect()}
    rules = reports.association_rules(spark, sf_small).collect()
    assert rules
    for r in rules:
        s = tuple(sorted(list(r["antecedent"]) + [r["consequent"]]))
        x = tuple(r["antecedent"])
        conf = sets[s]["receipts"] / sets[x]["receipts"]
        assert r["confidence"] == pytest.approx(conf) and conf >= 0.2
        assert r["support"] == pytest.approx(sets[s]["support"])
        assert r["lift"] == pytest.approx(conf / sets[(r["consequent"],)]["support"])


def test_approx_distinct_households_within_bounds(spark, sf_mid):
    est = reports.approx_distinct_households(spark, sf_mid)
    tc = core.transactions_clean(spark, sf_mid).where("store_id is not null")
    exact = (tc.groupBy("store_id", F.trunc("transaction_date", "week").alias("week_start"))
             .agg(F.count_distinct("household_id").alias("n")))
    rows = est.join(exact, ["store_id", "week_start"]).collect()
    assert len(rows) == exact.count() == est.count()
    errs = [abs(r["households_est"] - r["n"]) / r["n"] for r in rows]
    assert max(errs) <= 0.05 and sum(e <= 0.025 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_within_rank_error(spark, sf_small):
    got = {r["store_id"]: r for r in reports.approx_basket_spend_quantiles(spark, sf_small)
           .collect()}
    b = core.baskets(spark, sf_small).toPandas()
    for store, g in b.groupby("store_id", dropna=False):
        key = None if (isinstance(store, float) and math.isnan(store)) else store
        row = got[key]
        values = sorted(g["total_spend"])
        n = len(values)
        assert row["baskets"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            # Sums of doubles may differ in the last bits between runs.
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) <= 1e-9 * max(1, abs(v))]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_stratified_sample_laws(spark, sf_mid):
    a = reports.stratified_line_sample(spark, sf_mid)
    b = reports.stratified_line_sample(spark, sf_mid)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    assert a.select("file_name", "line_no").distinct().count() == len(rows_a)
    tc = core.transactions_clean(spark, sf_mid)
    assert a.exceptAll(tc.select(*a.columns)).count() == 0
    per = {r["store_id"]: r["count"] for r in tc.groupBy("store_id").count().collect()}
    kept = Counter(r["store_id"] for r in a.collect())
    f = 0.01
    for store, n in per.items():
        assert abs(kept.get(store, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_approx_top_products_lists_the_true_top(spark, sf_small):
    got = reports.approx_top_products(spark, sf_small).collect()
    counts = (core.transactions_clean(spark, sf_small).groupBy("product_id").count()
              .orderBy(F.col("count").desc()).collect())
    n = sum(r["count"] for r in counts)
    hundredth = counts[min(99, len(counts) - 1)]["count"]
    listed = {r["product_id"]: r["lines_est"] for r in got}
    true = {r["product_id"]: r["count"] for r in counts}
    assert len(listed) == len(got) <= 100
    for pid, est in listed.items():
        assert abs(est - true[pid]) <= 0.001 * n
    for pid, c in true.items():
        if c > hundredth + 0.002 * n:
            assert pid in listed
