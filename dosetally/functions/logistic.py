"""Bounded least-squares fitting of logistic curves to a column of short time series.

Spark has no non-linear least-squares solver, so this step runs in NumPy, vectorized across series.
Throughout, ``params`` has one row of plateau, growth and midpoint per series, ``t`` is the union of
all time points, ``y`` holds the observed values, and ``mask`` is 1 where a series has a value.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from numpy import ndarray
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.functions.columns import ColumnOrName

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Range = tuple[float, float]

_GROWTH_BANDS = 4
_GROWTH_RATES_PER_BAND = 6
_MIDPOINT_GRID_SIZE = 334
_MAX_ITERATIONS = 30
_SERIES_BATCH_SIZE = 128
_TIME_BATCH_SIZE = 256


def fit_logistic(
    times: ColumnOrName,
    values: ColumnOrName,
    plateau: Range,
    growth: Range,
    midpoint: Range,
) -> Column:
    """Fit ``plateau / (1 + exp(-growth * (t - midpoint)))`` to arrays of times and values.

    Returns a struct of the three parameters, each within its bounds, and the ``rmse``. The loss
    can have several local minima, so a grid search picks the best starting point in each
    growth-rate band, and each is then refined with Levenberg-Marquardt.
    """
    bounds = np.transpose([plateau, growth, midpoint]).astype(float)

    @F.pandas_udf("plateau double, growth double, midpoint double, rmse double")
    def logistic_fit(times: pd.Series, values: pd.Series) -> pd.DataFrame:
        slices = _batch_slices(len(times), _SERIES_BATCH_SIZE)
        fits = [
            _fit(bounds, *_align_series(times.iloc[idx], values.iloc[idx]))
            for idx in slices
        ]
        return pd.DataFrame(
            np.vstack(fits), columns=["plateau", "growth", "midpoint", "rmse"]
        )

    return logistic_fit(times, values)


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]


def _align_series(
    times: pd.Series, values: pd.Series
) -> tuple[ndarray, ndarray, ndarray]:
    t = np.unique(np.concatenate(times.tolist())).astype(float)
    y, mask = np.zeros((2, len(times), len(t)))
    for row, (series_times, series_values) in enumerate(zip(times, values)):
        columns = np.searchsorted(t, series_times)
        y[row, columns], mask[row, columns] = series_values, 1
    return t, y, mask


def _fit(bounds: ndarray, t: ndarray, y: ndarray, mask: ndarray) -> ndarray:
    """Return the best-fit parameters for each series, followed by the RMSE."""
    fits = np.stack(
        [
            _refine_params(params, bounds, t, y, mask)
            for params in _grid_search_initial_params(bounds, t, y, mask)
        ]
    )
    errors = np.stack([_squared_error(params, t, y, mask) for params in fits])
    best_params = fits[errors.argmin(axis=0), np.arange(len(y))]
    return np.column_stack(
        [best_params, np.sqrt(errors.min(axis=0) / mask.sum(axis=1))]
    )


def _grid_search_initial_params(
    bounds: ndarray, t: ndarray, y: ndarray, mask: ndarray
) -> list[ndarray]:
    """Find each series' best grid point per growth band, solving for the plateau in closed form."""
    growth_rates = np.geomspace(*bounds[:, 1], _GROWTH_BANDS * _GROWTH_RATES_PER_BAND)
    midpoints = np.linspace(*bounds[:, 2], _MIDPOINT_GRID_SIZE)
    grid = np.stack(
        np.meshgrid(1.0, growth_rates, midpoints, indexing="ij"), axis=-1
    ).reshape(-1, 3)

    dot_products, squared_norms = np.zeros((2, len(y), len(grid)))
    for time_slice in _batch_slices(len(t), _TIME_BATCH_SIZE):
        curves = _unit_logistic(grid, t[time_slice])
        dot_products += y[:, time_slice] @ curves.T
        squared_norms += mask[:, time_slice] @ (curves**2).T
    plateaus = np.clip(dot_products / np.maximum(squared_norms, 1e-30), *bounds[:, 0])
    errors = plateaus * (plateaus * squared_norms - 2 * dot_products)

    bands = np.split(np.arange(len(grid)), _GROWTH_BANDS)
    best_indices = (band[errors[:, band].argmin(axis=1)] for band in bands)
    return [
        np.column_stack([plateaus[np.arange(len(y)), i], grid[i, 1:]])
        for i in best_indices
    ]


def _refine_params(
    params: ndarray, bounds: ndarray, t: ndarray, y: ndarray, mask: ndarray
) -> ndarray:
    """Refine each series' parameters in place until convergence or the iteration limit."""
    error = _squared_error(params, t, y, mask)
    damping = np.full(len(params), 1e-3)
    active = np.arange(len(params))
    for _ in range(_MAX_ITERATIONS):
        series = t, y[active], mask[active]
        trial = _gauss_newton_step(params[active], damping[active], bounds, *series)
        trial_error = _squared_error(trial, *series)
        improved = trial_error < error[active]
        converged = np.isclose(trial_error, error[active], rtol=1e-5, atol=1e-12)

        params[active[improved]], error[active[improved]] = (
            trial[improved],
            trial_error[improved],
        )
        damping[active] = np.maximum(damping[active] * np.where(improved, 0.2, 8), 1e-9)
        active = active[~converged]
        if not len(active):
            break
    return params


def _gauss_newton_step(
    params: ndarray,
    damping: ndarray,
    bounds: ndarray,
    t: ndarray,
    y: ndarray,
    mask: ndarray,
) -> ndarray:
    """Take one damped Gauss-Newton step, holding parameters at an active bound fixed."""
    low, high = bounds
    sigmoid = _unit_logistic(params, t) * mask
    slope = params[:, :1] * sigmoid * (1 - sigmoid)
    jacobian = np.stack(
        [sigmoid, slope * (t - params[:, 2:3]), -slope * params[:, 1:2]], axis=1
    )
    descent = (jacobian @ (y - params[:, :1] * sigmoid)[:, :, None])[:, :, 0]
    is_free = ~((params <= low) & (descent < 0) | (params >= high) & (descent > 0))
    normal_matrix = jacobian @ jacobian.mT * is_free[:, :, None] * is_free[:, None, :]
    normal_matrix += (normal_matrix * damping[:, None, None] + 1e-12) * np.eye(3)
    step = np.linalg.solve(normal_matrix, (descent * is_free)[:, :, None])[:, :, 0]
    return np.clip(params + step, low, high)


def _squared_error(params: ndarray, t: ndarray, y: ndarray, mask: ndarray) -> ndarray:
    return ((params[:, :1] * _unit_logistic(params, t) * mask - y) ** 2).sum(axis=1)


def _unit_logistic(params: ndarray, t: ndarray) -> ndarray:
    """Evaluate the logistic curve with a plateau of 1, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * params[:, 1:2] * (t - params[:, 2:3]))
