"""Which households are about to stop shopping."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir

HORIZON_DAYS = 28
_FEATURES = ["recency", "trips", "span", "overdue"]


def _known_on(habits: DataFrame, cut: int) -> DataFrame:
    """What a household's shopping days up to a cut say, for households with any, and whether it then stayed away."""
    found = F.col(f"cut_{cut}")
    recency, span = found["recency"], found["span"]
    return habits.where(found["trips"] > 0).select(
        "household_id", F.log1p(recency).alias("recency"), F.log1p(found["trips"]).alias("trips"),
        F.log1p(span).alias("span"), F.log1p(recency * found["trips"] / (span + 1)).alias("overdue"),
        (F.col(f"cut_{cut - 1}.trips") == found["trips"]).cast("double").alias("churned") if cut else F.lit(None).alias("churned"))


def _risk(habits: DataFrame, learned_at: int, name: str) -> DataFrame:
    """The chance of staying away after the cut that follows ``learned_at``, by a model of what happened up to it."""
    known, past = _known_on(habits, learned_at - 1), _known_on(habits, learned_at)
    if past.isEmpty():
        return known.select("household_id", F.lit(0.5).alias(name))
    model = LogisticRegression(labelCol="churned", regParam=0.001, maxIter=50).fit(
        VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(past))
    weighed = sum((F.col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients, strict=True)),
                  F.lit(float(model.intercept)))
    return known.select("household_id", (1 / (1 + F.exp(-weighed))).alias(name))


def churn_risk(clean: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Chance that each household has no line in the ``horizon_days`` after the data end, and the same test on the last ones.

    A logistic regression learns from how recently, how often and how regularly households had shopped one
    horizon before, and which then stayed away.  ``test_risk`` sees nothing of the last horizon, in which
    ``churned`` says what happened; it is null for households that were not known before.  Data too short to
    learn from give 0.5.
    """
    shared_dir(clean.sparkSession)
    days = clean.select("household_id", "transaction_date").distinct().checkpoint()
    last = days.agg(F.max("transaction_date")).first()[0]
    if last is None:
        return days.select("household_id", F.lit(False).alias("churned"), F.lit(0.5).alias("test_risk"), F.lit(0.5).alias("risk"))
    cuts = []
    for number in range(3):
        end = F.lit(last - dt.timedelta(days=number * horizon_days))
        day = F.when(F.col("transaction_date") <= end, F.col("transaction_date"))
        cuts.append(F.struct(F.count(day).alias("trips"), F.datediff(end, F.max(day)).alias("recency"),
                             F.datediff(end, F.min(day)).alias("span")).alias(f"cut_{number}"))
    habits = days.groupBy("household_id").agg(*cuts).checkpoint()
    return (habits.select("household_id", (F.col("cut_0.trips") == F.col("cut_1.trips")).alias("churned"))
            .join(_risk(habits, 2, "test_risk"), "household_id", "left").join(_risk(habits, 1, "risk"), "household_id"))
