"""Courier models: ratings adjusted for hour-of-week effects, segmentation, and monthly anomaly detection."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import hour_of_week, minutes_between, settlement_period
from waybill.operators.effects import fit_adjusted_means
from waybill.operators.running import with_row_numbers
from waybill.session import materialize
from waybill.tables import COURIER_MONTH_KEY

SLOW_DELIVERY_MINUTES = 60

_HOURS_PER_WEEK = 168

# Maps each metric monitored for anomalies to its fact table column.
_MONITORED_COLUMNS = {"rating": "rate", "tips": "tip_sum", "amounts": "order_sum"}

# Prior weight, in deliveries, used to shrink each courier's expected value towards the global mean.
_PRIOR_DELIVERIES = 10

# In a normal distribution these quantiles lie at the mean and at this many standard deviations from it.
_SPREAD_QUANTILES = [0.05, 0.5, 0.95]
_SPREAD_Z_SCORE = 1.645


def compute_adjusted_ratings(facts: DataFrame, penalty: float) -> DataFrame:
    """Return each courier's mean rating, both raw and adjusted for hour-of-week effects."""
    adjusted_means = fit_adjusted_means(
        facts,
        "courier_id",
        "rate",
        hour_of_week(F.col("order_ts")),
        _HOURS_PER_WEEK,
        penalty,
    )
    return adjusted_means.toDF("courier_id", "deliveries", "rate_avg", "adjusted_rate")


def segment_couriers(
    facts: DataFrame, num_segments: int, min_deliveries: int
) -> DataFrame:
    """Cluster couriers with enough deliveries by k-means on standardised volume, rating, and tipped and slow shares."""
    delivery_count = F.count("*")
    is_slow = (
        minutes_between(F.col("order_ts"), F.col("delivery_ts")) > SLOW_DELIVERY_MINUTES
    )
    profiles = materialize(
        facts.groupBy("courier_id")
        .agg(
            delivery_count.alias("deliveries"),
            (F.sum("rate") / delivery_count).alias("rate_avg"),
            (F.count_if(F.col("tip_sum") > 0) / delivery_count).alias("tipped_share"),
            (F.count_if(is_slow) / delivery_count).alias("slow_share"),
        )
        .filter(F.col("deliveries") >= min_deliveries)
    )
    # K-means needs at least two distinct points.
    if len(profiles.drop("courier_id").distinct().take(2)) < 2:
        return profiles.withColumn("segment", F.lit(1))

    assembler = VectorAssembler(
        inputCols=["volume", "rate_avg", "tipped_share", "slow_share"],
        outputCol="measures",
    )
    assembled = assembler.transform(profiles.withColumn("volume", F.log("deliveries")))
    scaled = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(k=num_segments, maxIter=100, tol=1e-2, seed=0).fit(scaled)
    return model.transform(scaled).select(
        *profiles.columns, (F.col("prediction") + 1).alias("segment")
    )


def rank_anomalous_months(
    facts: DataFrame, ledger: DataFrame, flag_threshold: float
) -> DataFrame:
    """Rank all ledger rows by how anomalous the month's ratings, tips or order amounts are for that courier.

    Each score is a robust z-score across all courier-months. The scale is estimated from quantiles so that outliers
    cannot inflate it. ``score`` is the largest absolute z-score, and ``reason`` names its metric and direction.
    """
    deviations = materialize(_compute_deviation_scores(facts))
    z_scores = {}
    for name, quantiles in zip(
        _MONITORED_COLUMNS,
        deviations.approxQuantile(list(_MONITORED_COLUMNS), _SPREAD_QUANTILES, 1e-4),
        strict=True,
    ):
        lower, median, upper = quantiles or (0.0, 0.0, 0.0)
        # Amounts and tips are right-skewed, so each side of the median has its own scale.
        scale = F.when(F.col(name) > median, upper - median or 1.0).otherwise(
            median - lower or 1.0
        )
        z_scores[name] = (F.col(name) - median) / scale * _SPREAD_Z_SCORE

    def build_anomaly_struct(name: str, score: Column) -> Column:
        reason = F.when(score > 0, f"high_{name}").otherwise(f"low_{name}")
        return F.struct(F.abs(score).alias("score"), reason.alias("reason"))

    top_anomaly = F.greatest(
        *(build_anomaly_struct(name, score) for name, score in z_scores.items())
    )
    scored = deviations.select(
        *COURIER_MONTH_KEY,
        *(score.alias(f"{name}_score") for name, score in z_scores.items()),
        top_anomaly.score.alias("score"),
        top_anomaly.reason.alias("reason"),
        (top_anomaly.score > flag_threshold).alias("is_flagged"),
    )
    ranked = with_row_numbers(
        scored.withColumn("_rank", -F.col("score")),
        ["_rank", *COURIER_MONTH_KEY],
        "place",
    ).drop("_rank")
    payouts = ledger.select(
        *COURIER_MONTH_KEY, "courier_name", "orders_count", "courier_reward_sum"
    )
    return payouts.join(ranked, COURIER_MONTH_KEY)


def _compute_deviation_scores(facts: DataFrame) -> DataFrame:
    """Compute each monthly mean's deviation from the courier's expected value, scaled by both sample sizes.

    A courier's baseline is the median of their monthly means, so one outlier month does not distort the others. It
    is weighted by the delivery count of the other months, so a new courier is compared with the global mean.
    """
    mean_exprs = [
        F.avg(F.col(column).cast("decimal(19,5)")).cast("double").alias(name)
        for name, column in _MONITORED_COLUMNS.items()
    ]
    count = F.col("deliveries")
    monthly_means = materialize(
        facts.groupBy("courier_id", *settlement_period("order_ts")).agg(
            F.count("*").alias("deliveries"), *mean_exprs
        )
    )
    global_means = monthly_means.agg(
        *(
            F.zeroifnull(F.sum(count * F.col(name)) / F.sum(count))
            for name in _MONITORED_COLUMNS
        )
    ).first()
    # The median is cheap here: each group has one row per month, not per delivery.
    baselines = monthly_means.groupBy("courier_id").agg(
        F.sum(count).alias("all_deliveries"),
        *(F.median(name).alias(f"own_{name}") for name in _MONITORED_COLUMNS),
    )
    other_months_count = F.col("all_deliveries") - count
    effective_count = other_months_count + _PRIOR_DELIVERIES

    def compute_deviation(name: str, global_mean: float) -> Column:
        expected = (
            other_months_count * F.col(f"own_{name}") + _PRIOR_DELIVERIES * global_mean
        ) / effective_count
        return (
            (F.col(name) - expected) / F.sqrt(1 / count + 1 / effective_count)
        ).alias(name)

    return monthly_means.join(baselines, "courier_id").select(
        *COURIER_MONTH_KEY, *map(compute_deviation, _MONITORED_COLUMNS, global_means)
    )
