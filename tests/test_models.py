"""Validate the models against brute-force reference implementations or held-out data."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from dosetally.functions.logistic import fit_logistic
from dosetally.plans.campaign import MIDYEAR
from dosetally.plans.models import (
    daily_doses,
    late_reports,
    missing_days,
    rollouts,
    uptake,
)
from dosetally.sources.tables import read_table
from tests.brute_force import sum_by_area_and_day
from tests.support import (
    to_multiset,
    make_df,
    collect_rows,
    read_table_rows,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["sf0.01", "awkward"])


def first_doses_by_area(data_dir):
    rows = [
        row
        for row in read_table_rows(data_dir, "dose_summary")
        if (row["first_doses"] or 0) > 0
    ]
    return sum_by_area_and_day(rows, "first_doses")


@parametrize_datasets
def test_missing_day_estimates_match_ten_reference_iterations(spark, folders, tables):
    sums = sum_by_area_and_day(
        read_table_rows(folders[tables], "dose_summary"), "total"
    )
    by_area = defaultdict(dict)
    by_day = defaultdict(dict)
    for area, days in sums.items():
        for day, total in days.items():
            if total > 0:
                by_area[area][day] = by_day[day][area] = total

    def fit_factors(cells, fixed_factors):
        return {
            key: sum(totals.values()) / sum(map(fixed_factors.get, totals))
            for key, totals in cells.items()
        }

    day_factors = dict.fromkeys(by_day, 1.0)
    for _ in range(10):
        area_factors = fit_factors(by_area, day_factors)
        day_factors = fit_factors(by_day, area_factors)
    expected = {
        (area, day): area_factors[area] * factor
        for area, cells in by_area.items()
        for day, factor in day_factors.items()
        if min(cells) < day < max(cells) and day not in sums[area]
    }

    result = collect_rows(missing_days.estimate_missing_days(spark, folders[tables]))
    assert len(result) == len(expected) > 0
    assert {(area, day): value for area, day, value in result} == pytest.approx(
        expected, rel=1e-9
    )


def curve_rmse(t, y, plateau, growth, midpoint):
    curve = plateau / (1 + np.exp(np.minimum(-growth * (t - midpoint), 300)))
    return np.sqrt(((curve - y) ** 2).mean(axis=-1))


def grid_search_min_rmse(t, y):
    min_rmse = math.inf
    midpoints = np.linspace(0, 1000, 1001)[:, None]
    for growth in np.geomspace(0.001, 1, 90):
        sigmoids = 1 / (1 + np.exp(np.minimum(-growth * (t - midpoints), 300)))
        plateaus = np.clip(sigmoids @ y / (sigmoids**2).sum(axis=1), 0.5, 3)[:, None]
        min_rmse = min(
            min_rmse, np.sqrt(((plateaus * sigmoids - y) ** 2).mean(axis=1)).min()
        )
    return min_rmse


def assert_good_fit(fit, t, y):
    assert all(
        low <= fit[name] <= high
        for name, (low, high) in uptake.PARAMETER_BOUNDS.items()
    )
    assert fit.rmse == pytest.approx(
        curve_rmse(t, y, fit.plateau, fit.growth, fit.midpoint)
    )
    assert fit.rmse <= 0.0001 + 1.01 * grid_search_min_rmse(t, y)


@pytest.mark.parametrize("tables", ["sf0.001", "awkward"])
def test_uptake_curves_match_fine_grid_search(spark, folders, tables):
    areas = {
        a: days
        for a, days in first_doses_by_area(folders[tables]).items()
        if len(days) >= 28
    }
    fits = uptake.fit_uptake_curves(spark, folders[tables]).collect()
    assert fits
    assert to_multiset(fit[:3] for fit in fits) == to_multiset(
        (a, len(d), min(d)) for a, d in areas.items()
    )
    for fit in fits:
        days = areas[fit.area_id]
        t = np.array([(day - fit.first_date).days for day in days])
        assert_good_fit(fit, t, np.cumsum(list(days.values())) / sum(days.values()))


def test_logistic_fit_handles_spikes_and_long_gaps(spark):
    rng, series = random.Random(7), []
    for _ in range(70):
        gap = rng.choice([1, 30, 900])
        spike = rng.choice([1, 50, 100_000])
        t = np.cumsum([0, *rng.choices([1, 2, gap], [20, 5, 1], k=29)])
        doses = np.cumsum(rng.choices([1, 3, spike], [10, 5, 1], k=30))
        series.append((t.tolist(), (doses / doses[-1]).tolist()))
    df = make_df(spark, "t array<int>, y array<double>", series).coalesce(1)
    for t, y, fit in df.withColumn(
        "fit", fit_logistic("t", "y", **uptake.PARAMETER_BOUNDS)
    ).collect():
        assert_good_fit(fit, np.array(t), np.array(y))


def test_clustering_beats_quartile_baseline_converges_and_is_deterministic(
    spark, folders, many_tasks
):
    profiles = defaultdict(lambda: np.zeros(12))
    for area, days in first_doses_by_area(folders["sf0.01"]).items():
        for day, doses in days.items():
            if day.year == 2021:
                profiles[area][day.month - 1] += doses

    summary_df = read_table(spark, folders["sf0.01"], "dose_summary")
    result = (
        rollouts.cluster_rollout_profiles(summary_df)
        .orderBy("mean_month", "area_id")
        .collect()
    )
    assert sorted(row.area_id for row in result) == sorted(profiles)
    points = np.array(
        [profiles[row.area_id] / profiles[row.area_id].sum() for row in result]
    )
    assert [row.mean_month for row in result] == pytest.approx(
        points @ np.arange(1, 13)
    )

    def squared_distances(labels):
        centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    idx = np.arange(len(points))
    cluster_ids = np.array([row.cluster_id for row in result])
    quartiles = idx * 4 // len(points)
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert (
        squared_distances(cluster_ids)[idx, cluster_ids].sum()
        <= squared_distances(quartiles)[idx, quartiles].sum()
    )
    assert (squared_distances(cluster_ids).argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert to_multiset(
        rollouts.cluster_rollout_profiles(summary_df.repartition(7))
    ) == to_multiset(map(tuple, result))


@pytest.mark.parametrize("months", [[1] * 40 + [2, 3, 4], [5, 5, 5, 5, 5, 9], [3]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, months):
    rows = [
        {"area_id": area, "dose_date": date(2021, month, 1), "first_doses": 3}
        for area, month in enumerate(months)
    ]
    clusters_df = rollouts.cluster_rollout_profiles(
        make_df(spark, "dose_summary", rows)
    )
    pairs = set(collect_rows(clusters_df.select("mean_month", "cluster_id")))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(set(months))


def test_identical_profiles_with_near_zero_share_converge_to_one_cluster(spark):
    rows = [
        {"area_id": area, "dose_date": day, "first_doses": doses}
        for area in range(5)
        for day, doses in (("2021-01-01", 1), ("2021-02-01", 6_999_999))
    ]
    clusters_df = rollouts.cluster_rollout_profiles(
        make_df(spark, "dose_summary", rows)
    )
    assert to_multiset(clusters_df.select("cluster_id")) == {(0,): 5}


def rmsle(predictions, actuals):
    return np.sqrt(np.mean((np.log1p(predictions) - np.log1p(actuals)) ** 2))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_daily_predictions_beat_naive_baseline(spark, folders, tables):
    forecast = daily_doses.predict_daily_doses(spark, folders[tables]).toPandas()
    assert rmsle(forecast.predicted, forecast.actual) <= 0.9 * rmsle(
        forecast.baseline, forecast.actual
    )


def test_daily_predictions_do_not_leak_future_data(spark, folders, tmp_path):
    model_path = str(tmp_path / "model")
    cutoff = date(2021, 12, 31)
    result = daily_doses.predict_daily_doses(
        spark, folders["awkward"], model_path
    ).collect()
    sums = sum_by_area_and_day(
        read_table_rows(folders["awkward"], "dose_summary"), "total"
    )
    assert to_multiset(row[:4] for row in result) == to_multiset(
        (area, day, max(days[day], 0), max(days[prev_day], 0))
        for area, days in sums.items()
        for prev_day, day in zip(days, list(days)[1:])
        if day >= MIDYEAR
    )
    assert all(0 <= row.predicted < math.inf for row in result)
    cutoff_predictions = {
        row.area_id: row.predicted for row in result if row.dose_date == cutoff
    }

    summary_df = read_table(spark, folders["awkward"], "dose_summary")
    on_or_after_cutoff = F.col("dose_date") >= cutoff
    perturbed_df = summary_df.withColumn(
        "total", F.col("total") + F.when(on_or_after_cutoff, 1000).otherwise(0)
    )
    perturbed_result = daily_doses.predict(
        perturbed_df, daily_doses.train(perturbed_df)
    ).collect()
    assert {
        row.area_id: row.predicted
        for row in perturbed_result
        if row.dose_date == cutoff
    } == cutoff_predictions

    loaded_model = LinearRegressionModel.load(model_path)
    forecast_df = daily_doses.predict_day(
        summary_df.where(~on_or_after_cutoff), loaded_model, cutoff, active_days=365
    )
    forecast_rows = collect_rows(forecast_df.select("area_id", "predicted"))
    assert len(forecast_rows) == len(sums)
    assert cutoff_predictions and cutoff_predictions.items() <= set(forecast_rows)


def test_next_day_plan_beats_naive_baseline_on_holdout_day(spark, folders, tmp_path):
    monday = date(2021, 8, 2)
    rows = read_table_rows(folders["sf0.1"], "dose_summary")
    train_rows = [row for row in rows if row["dose_date"] and row["dose_date"] < monday]
    plan = daily_doses.plan_next_day_doses(
        spark, write_tables(tmp_path, dose_summary=train_rows)
    )

    sums, plan = sum_by_area_and_day(rows, "total"), plan.toPandas()
    active_areas = [
        a for a, days in sums.items() if any(0 < (monday - d).days <= 14 for d in days)
    ]
    assert to_multiset(zip(plan.area_id, plan.dose_date)) == to_multiset(
        (area, monday) for area in active_areas
    )
    plan = plan.assign(actual=[sums[area].get(monday) for area in plan.area_id]).query(
        "actual > 0"
    )
    assert rmsle(plan.predicted, plan.actual) <= 0.9 * rmsle(plan.baseline, plan.actual)


@pytest.mark.parametrize(("tables", "least"), [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_late_risk_meets_min_auc_and_matches_base_rate(spark, folders, tables, least):
    reports = late_reports.predict_late_reports(spark, folders[tables]).toPandas()
    ranks = reports.late_risk.rank()
    n_late = reports.is_late.sum()
    u_statistic = ranks[reports.is_late].sum() - n_late * (n_late + 1) / 2
    assert u_statistic / (n_late * (len(reports) - n_late)) >= least
    assert reports.late_risk.mean() == pytest.approx(reports.is_late.mean(), abs=0.03)


def test_late_risk_does_not_leak_arrival_time(spark, folders, tmp_path):
    model_path = str(tmp_path / "model")
    result_df = late_reports.predict_late_reports(spark, folders["awkward"], model_path)
    delays = defaultdict(list)
    for row in read_table_rows(folders["awkward"], "dose_summary"):
        if row["area_id"] is not None and (day := row["dose_date"]) and day >= MIDYEAR:
            delays[row["area_id"], day].append((row["received_at"].date() - day).days)
    assert to_multiset(result_df.drop("late_risk")) == to_multiset(
        (*key, min(d) > 1) for key, d in delays.items()
    )

    summary_df = read_table(spark, folders["awkward"], "dose_summary")
    delayed_arrival = F.when(
        F.col("dose_date") >= MIDYEAR, F.expr("received_at + INTERVAL 9 DAYS")
    )
    delayed_df = summary_df.withColumn(
        "received_at", F.coalesce(delayed_arrival, "received_at")
    )
    rescored_df = late_reports.predict_late_risk(
        delayed_df, late_reports.LatenessModel.train(delayed_df)
    )
    assert to_multiset(rescored_df.drop("is_late")) == to_multiset(
        result_df.drop("is_late")
    )

    loaded_model = late_reports.LatenessModel.load(spark, model_path)
    assert to_multiset(
        late_reports.predict_late_risk(summary_df, loaded_model)
    ) == to_multiset(result_df)
    unseen_df = make_df(spark, "area_id bigint, dose_date date", [(777, "2030-01-01")])
    assert 0 < loaded_model.score(unseen_df).first().late_risk < 1
