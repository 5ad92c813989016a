"""Invariants: the broadcast fallback gives the same rows, results do not depend on the
number of shuffle partitions, and enrichment keeps the line count."""

from tillroll.operators import enrichment, rollups
from tillroll.plans.tables import Tables


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                   for r in df.collect()), key=repr)


def test_dimension_over_the_broadcast_limit_is_shuffle_joined(spark, sf_small):
    t = Tables(spark, sf_small)
    small = enrichment.enrich_transactions(t.clean_transactions, t.dim_products)
    big = enrichment.enrich_transactions(t.clean_transactions, t.dim_products,
                                         max_broadcast_rows=0)
    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(small) and not hinted(big)
    assert _rows(small) == _rows(big)
    assert small.count() == t.clean_transactions.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            t = Tables(spark, sf_small)
            out.append((_rows(t.baskets), _rows(t.household_summary)))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_household_join_fallback_matches(spark, sf_small):
    t = Tables(spark, sf_small)
    a = rollups.household_summary(t.baskets, t.clean_households)
    b = rollups.household_summary(t.baskets, t.clean_households, max_broadcast_rows=0)
    assert _rows(a) == _rows(b)
