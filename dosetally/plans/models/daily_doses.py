"""Predict an area's doses on its next working day, for supply planning.

Doses are transformed to ``ln(1 + doses)`` so that one linear model fits both small and large areas.
The model predicts a day's deviation from the area's recent level, using only calendar features and
the area's own history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.columns import clamp, one_hot, all_not_null
from dosetally.functions.dates import Period, date_literal
from dosetally.plans.analysis.areas import sum_by_area_day
from dosetally.plans.campaign import MIDYEAR
from dosetally.plans.quality.timeliness import get_last_reported_day
from dosetally.sources.paths import require_new_path
from dosetally.sources.tables import read_table
from dosetally.workspace import cached, scratch_path

# An area is included in the plan if it has reported within this many days.
ACTIVE_DAYS = 14

# The level is the rolling mean of the last seven reported days. Its difference from the mean of
# each comparison window is a feature.
_LEVEL_DAYS = 7
_COMPARISON_DAYS = (1, 3, 21)
_N_FEATURES = len(_COMPARISON_DAYS) + 1 + 2 * 7
# Cap the predicted deviation, which can be arbitrarily large with only a few days of training data.
_MAX_STEP = 5.0


def build_examples(summary: DataFrame) -> DataFrame:
    """Build ``actual``, ``baseline``, ``level`` and ``features`` for each area and day.

    Each area's first day is excluded.
    """
    area_window = Window.partitionBy("area_id").orderBy("dose_date")

    def rolling_mean(days: int) -> Column:
        return F.avg("size").over(area_window.rowsBetween(-days, -1))

    rolling_means = {f"last_{days}": rolling_mean(days) for days in _COMPARISON_DAYS}
    features = [
        *(F.zeroifnull(F.col(name) - F.col("level")) for name in rolling_means),
        (F.col("baseline") == 0).cast("double"),
        *one_hot(F.weekday("dose_date"), 7),
        *one_hot(F.weekday("previous_date"), 7),
    ]
    return (
        sum_by_area_day(summary)
        .withColumn("actual", F.greatest("total", F.lit(0)))
        # Zeros are nearly always corrections, so exclude them from the area's level.
        .withColumn("size", F.when(F.col("actual") > 0, F.log1p("actual")))
        .withColumns(
            {
                "baseline": F.lag("actual").over(area_window),
                "previous_date": F.lag("dose_date").over(area_window),
                "level": F.coalesce(rolling_mean(_LEVEL_DAYS), F.lit(0.0)),
                **rolling_means,
            }
        )
        .filter(all_not_null("baseline"))
        .withColumn("features", F.array(*features))
        .select("area_id", "dose_date", "actual", "baseline", "level", "features")
    )


def train(summary: DataFrame, before: date = MIDYEAR) -> LinearRegressionModel:
    """Fit the model on the days before a cutoff, using normal equations in one distributed pass."""
    examples = build_examples(summary.filter(Period(end=before).holds("dose_date")))
    training = examples.select(
        "features", (F.log1p("actual") - F.col("level")).alias("label")
    )
    # If the training set is empty, this example makes the model predict the area's recent level.
    zero_example = summary.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), _N_FEATURES), F.lit(0.0)
    )
    with cached(training.union(zero_example)) as cached_training:
        regression = LinearRegression(solver="normal", regParam=0.001)
        return regression.fit(
            cached_training.withColumn("features", array_to_vector(F.col("features")))
        )


def predict(
    summary: DataFrame, model: LinearRegressionModel, start: date = MIDYEAR
) -> DataFrame:
    """Return one-day-ahead ``predicted`` doses for each reported day from ``start`` onward."""
    examples = build_examples(summary).filter(Period(start).holds("dose_date"))
    scored = model.transform(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    deviation = clamp(F.col("prediction"), -_MAX_STEP, _MAX_STEP)
    predicted = F.expm1(F.greatest(F.col("level") + deviation, F.lit(0.0)))
    return scored.select(
        "area_id",
        "dose_date",
        "actual",
        "baseline",
        F.round(predicted, 3).alias("predicted"),
    )


def predict_day(
    summary: DataFrame,
    model: LinearRegressionModel,
    day: date,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Predict a future day's doses for the areas that reported in the preceding ``active_days``."""
    history = summary.filter(Period(end=day).holds("dose_date") & all_not_null("total"))
    recent_rows = history.filter(
        Period(day - timedelta(days=active_days)).holds("dose_date")
    )
    placeholder_rows = recent_rows.withColumns(
        {"dose_date": date_literal(day), "total": F.lit(0)}
    )
    return predict(history.unionByName(placeholder_rows), model, day).drop("actual")


def predict_daily_doses(
    spark: SparkSession, data_dir: str, save_model: str | None = None
) -> DataFrame:
    """Train and save a midyear model, then predict each area's doses a day ahead from July 2021."""
    summary = read_table(spark, data_dir, "dose_summary")
    model_path = require_new_path(
        spark, save_model or scratch_path(spark, "daily_doses_model")
    )
    model = train(summary)
    model.save(model_path)
    return predict(summary, model)


def plan_next_day_doses(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    day: date | None = None,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Predict each active area's doses for the day after the last reported day.

    The last reported day is the latest one that enough areas reported. Pass ``day`` to plan for
    another date. ``model`` is the path of a saved model; if omitted, one is trained on all earlier
    days.
    """
    summary = read_table(spark, data_dir, "dose_summary")
    day = day or get_last_reported_day(
        summary.filter(all_not_null("total")), "area_id"
    ) + timedelta(days=1)
    fitted_model = (
        LinearRegressionModel.load(model) if model else train(summary, before=day)
    )
    return predict_day(summary, fitted_model, day, active_days)
