"""Predict which areas' daily reports will arrive late, so they can be followed up in time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.columns import one_hot
from dosetally.functions.dates import Period
from dosetally.operators.aggregates import count_by
from dosetally.plans.campaign import MIDYEAR
from dosetally.plans.quality.timeliness import MAX_DELAY_DAYS, get_first_arrivals
from dosetally.sources.paths import require_new_path
from dosetally.sources.tables import read_table
from dosetally.workspace import checkpoint, scratch_path

# Pseudo-count used to smooth each area's late rate toward the overall rate.
_PRIOR_REPORTS = 5


@dataclass(frozen=True)
class LatenessModel:
    """A logistic regression on the weekday and a target encoding of the area (``habit``).

    The encoding is the area's log-odds of being late minus the overall log-odds, or 0 for an unseen
    area. Encodings scale with the number of areas, so they are joined as a DataFrame rather than
    collected to the driver.
    """

    habits: DataFrame
    regression: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, summary: DataFrame, before: date = MIDYEAR) -> LatenessModel:
        """Train on the reports that were both dated and received before the cutoff."""
        training_period = Period(end=before)
        labeled_reports = _label_reports(
            summary.filter(
                training_period.holds("dose_date")
                & training_period.holds("received_at")
            )
        )
        weekday = F.weekday("dose_date").alias("weekday")
        label = F.col("is_late").cast("int")
        counts = checkpoint(
            count_by(labeled_reports, ["area_id", weekday, label.alias("label")], "n")
        )

        n_late = F.sum(F.col("label") * F.col("n"))
        n_total = F.sum("n")
        overall_rate = counts.agg((n_late + 1) / (n_total + 2)).first()[0] or 0.5
        area_encodings = counts.groupBy("area_id").agg(
            _relative_log_odds(n_late, n_total, overall_rate).alias("habit")
        )

        # Use leave-one-out encoding, as target leakage would inflate this feature's weight.
        area_window = Window.partitionBy("area_id")
        loo_encoding = _relative_log_odds(
            n_late.over(area_window) - F.col("label"),
            n_total.over(area_window) - 1,
            overall_rate,
        )
        examples = counts.select(
            F.round(loo_encoding, 2).alias("habit"), "weekday", "label", "n"
        )
        return cls(area_encodings, _fit(examples))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatenessModel:
        """Load a saved model."""
        regression = GeneralizedLinearRegressionModel.load(f"{path}/regression")
        return cls(spark.read.parquet(f"{path}/habits"), regression)

    def save(self, path: str) -> None:
        """Save the model to a directory that must not already exist."""
        self.habits.write.parquet(f"{path}/habits")
        self.regression.save(f"{path}/regression")

    def score(self, area_days: DataFrame) -> DataFrame:
        """Add ``late_risk`` to rows of ``area_id`` and ``dose_date``. Future dates are allowed."""
        features = _build_features(F.zeroifnull("habit"), F.weekday("dose_date"))
        feature_rows = area_days.join(self.habits, "area_id", "left").withColumn(
            "features", features
        )
        risk = F.round("prediction", 6).alias("late_risk")
        return self.regression.transform(feature_rows).select(*area_days.columns, risk)


def predict_late_risk(
    summary: DataFrame, model: LatenessModel, start: date = MIDYEAR
) -> DataFrame:
    """Return the actual lateness and predicted risk of each report dated on or after ``start``."""
    return model.score(_label_reports(summary.filter(Period(start).holds("dose_date"))))


def _label_reports(summary: DataFrame) -> DataFrame:
    is_late = (F.col("delay") > MAX_DELAY_DAYS).alias("is_late")
    return get_first_arrivals(summary, ["area_id"]).select(
        "area_id", "dose_date", is_late
    )


def _relative_log_odds(n_late: Column, n_total: Column, overall_rate: float) -> Column:
    odds = (n_late + _PRIOR_REPORTS * overall_rate) / (
        n_total - n_late + _PRIOR_REPORTS * (1 - overall_rate)
    )
    return F.log(odds * (1 - overall_rate) / overall_rate)


def _build_features(area_encoding: Column, weekday: Column) -> Column:
    return array_to_vector(F.array(area_encoding, *one_hot(weekday, 7)))


def _fit(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit on weighted examples. Aggregating duplicates leaves a few thousand rows at any scale."""
    # Add one late and one on-time example so the fit is defined even if a class is missing.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.lit(0.0), F.lit(-1), F.col("id"), F.lit(1)
    )
    training = (
        examples.union(pseudo_examples)
        .groupBy("habit", "weekday", "label")
        .agg(F.sum("n").alias("n"))
    )
    features = _build_features(F.col("habit"), F.col("weekday"))
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="n", regParam=0.001
    )
    return regression.fit(checkpoint(training).withColumn("features", features))


def predict_late_reports(
    spark: SparkSession, data_dir: str, save_model: str | None = None
) -> DataFrame:
    """Train and save a midyear model, then predict each report's lateness risk from July 2021."""
    summary = read_table(spark, data_dir, "dose_summary")
    model_path = require_new_path(
        spark, save_model or scratch_path(spark, "lateness_model")
    )
    model = LatenessModel.train(summary)
    model.save(model_path)
    return predict_late_risk(summary, model)
