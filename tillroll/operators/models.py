"""Household models: behaviour segments by k-means and a next-week spend forecast.

Both run on the household summary or weekly history, one row per household
or household-week, and keep the work distributed: k-means uses Spark ML, and
its refinement and the forecast are plain aggregations.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir

SEGMENT_FEATURES = ("total_trips", "total_spend", "avg_basket_size")


def standardized_features(summary: DataFrame,
                          columns: tuple[str, ...] = SEGMENT_FEATURES) -> DataFrame:
    """ln(1 + x) of each column, standardised to mean 0 and population deviation 1.

    A column with zero deviation becomes 0.  The means and deviations are one
    aggregate row.  The logarithms are checkpointed, so the summary is computed once.
    """
    shared_dir(summary.sparkSession)
    logs = summary.select("household_id", *[F.log1p(F.col(c).cast("double")).alias(f"f{i}")
                                            for i, c in enumerate(columns)]).checkpoint()
    names = [f"f{i}" for i in range(len(columns))]
    stats = logs.agg(*[F.avg(n).alias(f"m_{n}") for n in names],
                     *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    z = []
    for n in names:
        mean, sd = stats[f"m_{n}"] or 0.0, stats[f"s_{n}"] or 0.0
        z.append((((F.col(n) - F.lit(mean)) / F.lit(sd)) if sd > 0 else F.lit(0.0)).alias(n))
    return logs.select("household_id", *z)


def _nearest(names: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest center by squared distance; ties go to the lower index."""
    dists = [sum((F.col(n) - F.lit(c[i])) ** 2 for i, n in enumerate(names)) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def household_segments(summary: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Five behaviour segments of shopping households by k-means on trips, spend and size.

    Spark ML's k-means gives the starting centres; Lloyd steps (assign each
    household to its nearest segment mean, recompute the means) then run
    until no household moves, so the result is a k-means fixed point: each
    household is at least as close to its own segment's mean as to any other.
    Each step's assignment is checkpointed to cut the lineage.
    """
    feats = standardized_features(summary)
    names = [c for c in feats.columns if c != "household_id"]
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features",
                   predictionCol="segment").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    current = feats.withColumn("segment", _nearest(names, centers)).checkpoint()
    while True:
        means = (current.groupBy("segment").agg(*[F.avg(n).alias(n) for n in names])
                 .orderBy("segment").collect())
        by_seg = {r["segment"]: [r[n] for n in names] for r in means}
        centers = [by_seg.get(j, centers[j]) for j in range(len(centers))]
        nxt = current.withColumn("_next", _nearest(names, centers))
        moved = nxt.where(F.col("_next") != F.col("segment")).count()
        if moved == 0:
            return current.select("household_id", F.col("segment").cast("int").alias("segment"))
        current = nxt.select("household_id", *names,
                             F.col("_next").alias("segment")).checkpoint()


def spend_forecast(weekly: DataFrame, last_week, alpha: float = 0.3) -> DataFrame:
    """Next-week spend per household by exponential smoothing of its weekly spend.

    Weeks from the household's first active week to the last week of the
    data count, with inactive weeks as 0 spend; a week ``a`` weeks before the
    last week weighs (1 − alpha)^a.  The forecast is the weighted mean, so a
    household that stopped shopping decays toward 0.  The sum of weights has a
    closed form, so the whole forecast is one grouped aggregation.
    """
    age = (F.datediff(F.lit(last_week), F.col("week_start")) / 7).cast("int")
    weighted = F.col("spend") * F.pow(F.lit(1.0 - alpha), age)
    agg = (weekly.groupBy("household_id")
           .agg(F.min("week_start").alias("first_week"), F.count(F.lit(1)).alias("active_weeks"),
                F.sum("spend").alias("_total"), F.sum(weighted).alias("_weighted")))
    weeks = ((F.datediff(F.lit(last_week), F.col("first_week")) / 7).cast("int") + 1)
    norm = (1.0 - F.pow(F.lit(1.0 - alpha), weeks)) / F.lit(alpha)
    return agg.select(
        "household_id", F.date_add(F.lit(last_week), 7).alias("forecast_week"),
        weeks.alias("weeks_observed"), "active_weeks",
        (F.col("_total") / weeks).alias("mean_weekly_spend"),
        (F.col("_weighted") / norm).alias("forecast_spend"))
