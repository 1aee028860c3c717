"""Lightweight models of a table's change activity, each fitted to a bounded-size aggregate of the log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    floor,
    least,
    lit,
    max_by,
    median,
    rint,
    struct,
    try_divide,
    when,
)

from rowtide.functions.changes import IS_DELETE, last_change
from rowtide.functions.clock import epoch_hours, hour_start
from rowtide.model import LANDED_AT, SEQ, VERSION, ChangeLog
from rowtide.workspace import materialize

_HOURS_PER_WEEK = 168
# Forecast weight of the hour-of-week median. The rest goes to the smoother day-by-hour seasonal estimate.
_OWN_HOUR_WEIGHT = 0.25

# Training features are binned in steps of 1/_STEPS, which leaves a few thousand rows at any scale.
_STEPS = 32
_FEATURES = ["_busy", "_idle", "_deleted"]


def forecast_volume(log: ChangeLog, training_start: datetime, weeks: int) -> DataFrame:
    """Train on `weeks` weeks of hourly change counts and forecast each hour of the following week.

    Each hour of the week is first reduced to its median to suppress outliers such as bulk commits. The forecast
    is weighted towards the weekday's total times the hour's share of a day, which pools many more observations
    than that hour alone. The output also includes `baseline_changes` (the hour's mean) and `actual_changes`.
    """
    first_hour = (training_start - datetime(1970, 1, 1)) // timedelta(hours=1)
    num_hours = (weeks + 1) * _HOURS_PER_WEEK
    landed_at = col(LANDED_AT)
    volumes = (
        log.rows.filter(
            (landed_at >= hour_start(lit(first_hour)))
            & (landed_at < hour_start(lit(first_hour + num_hours)))
        )
        .groupBy((epoch_hours(landed_at) - first_hour).alias("id"))
        .agg(count_distinct(SEQ).alias("_volume"))
    )
    calendar = (
        log.rows.sparkSession.range(num_hours, numPartitions=1)
        .join(volumes, "id", "left")
        .fillna({"_volume": 0})
    )

    is_training = col("id") < weeks * _HOURS_PER_WEEK
    hour_of_week = col("_slot")
    hourly_stats = calendar.groupBy((col("id") % _HOURS_PER_WEEK).alias("_slot")).agg(
        F.sum(when(~is_training, col("_volume"))).alias("actual_changes"),
        avg(when(is_training, col("_volume"))).alias("baseline_changes"),
        median(when(is_training, col("_volume"))).alias("_usual"),
    )
    day_window = Window.partitionBy(floor(hour_of_week / 24))
    hour_window = Window.partitionBy(hour_of_week % 24)
    hourly_stats = hourly_stats.withColumn(
        "_day_level", F.sum("_usual").over(day_window)
    )
    hour_share = try_divide(
        F.sum("_usual").over(hour_window), F.sum("_day_level").over(hour_window)
    )
    seasonal_estimate = col("_day_level") * coalesce(hour_share, lit(0.0))
    return hourly_stats.select(
        hour_start(hour_of_week + first_hour + weeks * _HOURS_PER_WEEK).alias(
            "hour_start"
        ),
        "actual_changes",
        "baseline_changes",
        (
            _OWN_HOUR_WEIGHT * col("_usual")
            + (1 - _OWN_HOUR_WEIGHT) * seasonal_estimate
        ).alias("predicted_changes"),
    )


def predict_change_probability(log: ChangeLog, cutoff: int, horizon: int) -> DataFrame:
    """Predict the probability that each key changed up to version `cutoff` changes in the next `horizon` versions.

    The model is a logistic regression on the key's commit count, how long it has been idle and whether it is
    deleted. It is trained on features as of `cutoff - horizon`, with labels from the log up to the cutoff.
    Later changes are used only to populate `changed_again`, for evaluating the scores.
    """
    if not 0 < horizon < cutoff:
        raise ValueError("the horizon must lie between 0 and the cutoff")
    version = col(VERSION)
    training_cutoff = cutoff - horizon

    def build_features(as_of_version: int) -> Column:
        observed_version = when(version <= as_of_version, version)
        return struct(
            F.max(observed_version).alias("_version"),
            F.log(count(observed_version)).alias("_busy"),
            least(1 - F.max(observed_version) / as_of_version, lit(1.0)).alias("_idle"),
            max_by(col(IS_DELETE).cast("double"), observed_version).alias("_deleted"),
        )

    features = materialize(
        log.rows.groupBy(*log.keys, VERSION)
        .agg(last_change()[IS_DELETE].alias(IS_DELETE))
        .groupBy(*log.keys)
        .agg(
            build_features(training_cutoff).alias("_then"),
            build_features(cutoff).alias("_now"),
            (F.max(version) > cutoff).alias("changed_again"),
        )
        .filter(col("_now._version").isNotNull())
    )
    binned_features = [
        (rint(col("_then")[name] * _STEPS) / _STEPS).alias(name) for name in _FEATURES
    ]
    label = (col("_now._version") > training_cutoff).cast("double").alias("label")
    training_data = (
        features.filter(col("_then._version").isNotNull())
        .groupBy(*binned_features, label)
        .count()
    )
    intercept, weights = _fit_logistic(training_data)
    terms = [
        col("_now")[name] * weight
        for name, weight in zip(_FEATURES, weights, strict=True)
    ]
    score = 1 / (1 + exp(-sum(terms, lit(intercept))))
    return features.select(
        *log.keys,
        col("_now._version").alias("last_version"),
        "changed_again",
        score.alias("score"),
    )


def _fit_logistic(training_data: DataFrame) -> tuple[float, list[float]]:
    """Fit a logistic regression weighted by `count` and return its intercept and coefficients.

    With fewer than two label classes, fall back to assuming that idle keys stay idle.
    """
    training_data = materialize(
        training_data.repartition(1).sortWithinPartitions(*_FEATURES, "label")
    )
    if training_data.select("label").distinct().count() < 2:
        return 0.0, [-1.0 if name == "_idle" else 0.0 for name in _FEATURES]
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        training_data
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=25, tol=1e-5
    ).fit(assembled)
    return model.intercept, model.coefficients.toArray().tolist()
