"""Per-delivery models, trained on deliveries ordered before a cut-off and used to score the rest.

Courier IDs are too high-cardinality to one-hot encode. Each courier's effect is computed as an aggregate instead,
shrunk towards the global mean when the courier has few deliveries, and joined to the rows being scored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import instant, minutes_between
from waybill.operators.joins import join_lookup
from waybill.session import materialize, materialize_with_metrics

# Durations that exceed this or are not positive come from clock errors.
MAX_PLAUSIBLE_MINUTES = 240

# Ratings below this pull a courier towards the lowest pay tier.
LOW_RATING_THRESHOLD = 4

# Prior weight, in deliveries, used to shrink each courier's estimate towards the global mean.
_PRIOR_DELIVERIES = 5

_NULL_PREDICTION = "CAST(NULL AS double)"


def _duration_minutes() -> Column:
    return minutes_between(F.col("order_ts"), F.col("delivery_ts"))


def _is_plausible_duration(minutes: Column) -> Column:
    return (minutes > 0) & (minutes <= MAX_PLAUSIBLE_MINUTES)


def _train_test_split(df: DataFrame, cut_off: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cut_off = F.col("order_ts") < instant(cut_off)
    return df.filter(is_before_cut_off), df.filter(~is_before_cut_off)


def _categorical_feature(value: Column, name: str, num_categories: int) -> Column:
    """Return a categorical feature with its cardinality in the metadata, so encoding needs no pass over the data."""
    return value.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_categories}}
    )


def predict_minutes(facts: DataFrame, cut_off: datetime) -> DataFrame:
    """Predict the duration of each delivery ordered from ``cut_off`` on, using hour, weekday, order size and courier.

    The effects are multiplicative, so the model is log-linear; the prediction is therefore a median.
    """
    dataset = facts.select(
        "delivery_id",
        "courier_id",
        "order_ts",
        _duration_minutes().alias("actual_minutes"),
        _categorical_feature(F.hour("order_ts"), "hour", 24),
        _categorical_feature(F.weekday("order_ts"), "weekday", 7),
        F.log(F.greatest(F.col("order_sum").cast("double"), F.lit(0.0)) + 100).alias(
            "order_size"
        ),
    ).filter(_is_plausible_duration(F.col("actual_minutes")))
    train_df, test_df = _train_test_split(dataset, cut_off)
    if train_df.isEmpty():
        return test_df.select(
            "delivery_id",
            "actual_minutes",
            F.expr(_NULL_PREDICTION).alias("predicted_minutes"),
        )

    encoder = OneHotEncoder(
        inputCols=["hour", "weekday"], outputCols=["hours", "weekdays"]
    ).fit(train_df)
    feature_pipeline = PipelineModel(
        [
            encoder,
            VectorAssembler(
                inputCols=["hours", "weekdays", "order_size"], outputCol="x"
            ),
        ]
    )
    labelled = feature_pipeline.transform(train_df).withColumn(
        "label", F.log("actual_minutes")
    )
    model = LinearRegression(featuresCol="x", solver="normal", regParam=1e-4).fit(
        labelled
    )

    smoothed_residual = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + _PRIOR_DELIVERIES
    )
    courier_effects = materialize(
        model.transform(labelled)
        .groupBy("courier_id")
        .agg(smoothed_residual.alias("pace"))
    )
    base_predictions = model.transform(feature_pipeline.transform(test_df)).select(
        *dataset.columns, "prediction"
    )
    minutes = F.least(
        F.exp(F.col("prediction") + F.zeroifnull("pace")),
        F.lit(float(MAX_PLAUSIBLE_MINUTES)),
    )
    return join_lookup(
        base_predictions, courier_effects, ["courier_id"], keys_like=test_df
    ).select("delivery_id", "actual_minutes", minutes.alias("predicted_minutes"))


def predict_low_ratings(facts: DataFrame, cut_off: datetime) -> DataFrame:
    """Predict low-rating probabilities for deliveries ordered from ``cut_off`` on, using duration and courier history."""
    dataset = facts.select(
        "delivery_id",
        "courier_id",
        "order_ts",
        F.when(_is_plausible_duration(_duration_minutes()), _duration_minutes()).alias(
            "minutes"
        ),
        (F.col("rate") < LOW_RATING_THRESHOLD).alias("is_low"),
    )
    train_df, test_df = _train_test_split(dataset, cut_off)
    labelled = train_df.select(
        "courier_id", "minutes", F.col("is_low").cast("int").alias("label")
    )
    courier_stats, (total_count, low_count) = materialize_with_metrics(
        labelled.groupBy("courier_id").agg(
            F.count("*").alias("deliveries"), F.sum("label").alias("lows")
        ),
        F.sum("deliveries"),
        F.sum("lows"),
    )
    if not total_count or low_count in (0, total_count):
        base_rate = (
            F.lit(low_count / total_count) if total_count else F.expr(_NULL_PREDICTION)
        )
        return test_df.select(
            "delivery_id", "is_low", base_rate.alias("low_probability")
        )

    def build_features(
        courier_count: Column, courier_low_count: Column
    ) -> dict[str, Column]:
        low_share = (
            courier_low_count + _PRIOR_DELIVERIES * low_count / total_count
        ) / (courier_count + _PRIOR_DELIVERIES)
        return {
            "courier_odds": F.log(low_share / (1 - low_share)),
            "duration": F.zeroifnull(F.log("minutes")),
            "has_wrong_clock": F.isnull("minutes").cast("double"),
        }

    # Leave-one-out encoding: exclude each training row's own label from its courier's stats to avoid target leakage.
    train_features = build_features(
        F.col("deliveries") - 1, F.col("lows") - F.col("label")
    )
    assembler = VectorAssembler(inputCols=list(train_features), outputCol="features")
    assembled = assembler.transform(
        join_lookup(labelled, courier_stats, ["courier_id"]).withColumns(train_features)
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(assembled)

    test_features = build_features(F.zeroifnull("deliveries"), F.zeroifnull("lows"))
    predictions = model.transform(
        assembler.transform(
            join_lookup(test_df, courier_stats, ["courier_id"]).withColumns(
                test_features
            )
        )
    )
    return predictions.select(
        "delivery_id",
        "is_low",
        vector_to_array("probability")[1].alias("low_probability"),
    )
