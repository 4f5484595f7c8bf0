"""Simulate first-dose coverage scenarios per region and roll them up to zones and the country.

Each region follows a damped trend, starting from its dose rate over the last four weeks and its
growth against the previous four. Growth errors are estimated from history as a national component
plus a regional one. Each scenario samples one national error shared by all regions and a separate
error for each region.

Not everyone gets vaccinated, so in each scenario a region saturates at a ceiling sampled between
the coverage implied by the national slowdown to date and its full population.

The cost scales with the number of regions, scenarios and weeks, not with the number of input rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import percent_of
from dosetally.functions.columns import array_literal, clamp
from dosetally.functions.dates import date_literal
from dosetally.plans.analysis.coverage import LOCATION_COLUMNS, roll_up

_BLOCK_WEEKS = 4
_HISTORY_BLOCKS = 13
# Growth is the weekly change in the log dose rate.
_MAX_GROWTH = 0.3
_MIN_ERROR = 0.02
# Fallback damping factor when the history is too short to fit one, and bounds for a fitted factor.
_DEFAULT_DAMPING = 0.9
_DAMPING_RANGE = (0.5, 0.95)
_MAD_TO_STDDEV = 1 / NormalDist().inv_cdf(0.75)


@dataclass(frozen=True)
class ForecastConfig:
    """Coverage targets, forecast horizon and simulation settings.

    ``as_of`` is the data cutoff date, by default the last day reported by ``reporting_share`` of
    the regions. ``damping`` is the fraction of dose rate growth retained after each week; by
    default it is fitted to the national history.
    """

    targets: Sequence[int] = (70, 75, 80, 90)
    as_of: date | None = None
    weeks: int = 52
    scenarios: int = 100
    damping: float | None = None
    reporting_share: float = 0.25
    seed: int = 0

    def __post_init__(self) -> None:
        if self.weeks < 1 or self.scenarios < 1 or not 0 <= (self.damping or 0) < 1:
            raise ValueError(
                "an outlook needs a week, a scenario, and a damping from 0 to under 1"
            )


def estimate_region_trends(
    regions: DataFrame, daily_doses: DataFrame, as_of: date
) -> DataFrame:
    """Compute each region's cumulative doses, weekly rate, growth and growth error scales.

    ``national_error`` and ``own_error`` are the national and regional error scales. ``damping``
    and ``lowest_ceiling``, a share of the population, are the same for all regions.
    """
    block_index = F.floor(
        F.datediff(date_literal(as_of), "dose_date") / (7 * _BLOCK_WEEKS)
    )
    grouped_doses = daily_doses.groupBy(
        "region_name", F.least(block_index, F.lit(_HISTORY_BLOCKS)).alias("block")
    )
    newest_first_window = Window.partitionBy("region_name").orderBy("block")
    cumulative_window = newest_first_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    block_window = Window.partitionBy("block")
    active_population = F.when(F.col("so_far") > 0, F.col("population"))
    blocks = (
        regions.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(_HISTORY_BLOCKS)))
        )
        .join(
            grouped_doses.agg(F.sum("first_doses").alias("own")),
            ["region_name", "block"],
            "left",
        )
        .withColumn("own", F.zeroifnull("own"))
        .withColumn("so_far", F.sum("own").over(cumulative_window))
        .withColumn("national", F.sum("own").over(block_window))
        .withColumn(
            "midway", F.sum("so_far").over(block_window) - F.col("national") / 2
        )
        .withColumn("begun", F.sum(active_population).over(block_window))
    )

    def diff(value: Column) -> Column:
        return value - F.lead(value).over(newest_first_window)

    def compute_growth(doses_col: str) -> Column:
        # The oldest block accumulates all earlier doses, so its rate is undefined.
        log_rate = F.when(
            F.col("block") < _HISTORY_BLOCKS, F.log1p(F.greatest(doses_col, F.lit(0)))
        )
        return clamp(diff(log_rate) / _BLOCK_WEEKS, -_MAX_GROWTH, _MAX_GROWTH)

    def get_latest(value: Column) -> Column:
        return F.min_by(value, "block")

    def estimate_stddev(residual_col: str, doses_col: str) -> Column:
        mad = F.median(F.when(F.col(doses_col) > 0, F.abs(residual_col)))
        return F.greatest(mad * _MAD_TO_STDDEV, F.lit(_MIN_ERROR))

    regional_growth = F.col("own_growth")
    national_growth = F.col("national_growth")
    has_history = F.lead("national", 2).over(newest_first_window) > 0
    # On a logistic curve, the ratio of new to cumulative doses falls linearly to 0 at the ceiling.
    midpoint_doses = F.col("midway")
    relative_rate = F.try_divide("national", "midway")
    ceiling = F.when(
        diff(relative_rate) < 0,
        midpoint_doses - relative_rate * diff(midpoint_doses) / diff(relative_rate),
    )
    return (
        blocks.withColumns(
            {
                "own_growth": compute_growth("own"),
                "national_growth": compute_growth("national"),
            }
        )
        .withColumns(
            {
                "own_surprise": diff(regional_growth - national_growth),
                "surprise": diff(national_growth),
            }
        )
        .withColumn(
            "earlier_growth",
            F.when(has_history, F.lead(national_growth).over(newest_first_window)),
        )
        .withColumn("ceiling", F.least(F.try_divide(ceiling, "begun"), F.lit(1.0)))
        .groupBy("zone_name", "region_name", "population")
        .agg(
            F.sum("own").alias("doses"),
            get_latest(F.greatest("own", F.lit(0)) / _BLOCK_WEEKS).alias("pace"),
            # Regional growth is noisy, so shrink it halfway toward national growth.
            get_latest((regional_growth + national_growth) / 2).alias("growth"),
            estimate_stddev("surprise", "national").alias("national_error"),
            estimate_stddev("own_surprise", "own").alias("own_error"),
            _fit_damping(national_growth, F.col("earlier_growth")).alias("damping"),
            get_latest(F.col("ceiling")).alias("lowest_ceiling"),
        )
    )


def _fit_damping(growth: Column, previous_growth: Column) -> Column:
    """Fit the weekly damping factor by least squares on the growth of consecutive blocks."""
    block_damping = F.try_divide(
        F.sum(growth * previous_growth), F.sum(previous_growth * previous_growth)
    )
    block_damping = clamp(
        block_damping, *(bound**_BLOCK_WEEKS for bound in _DAMPING_RANGE)
    )
    return F.coalesce(F.pow(block_damping, 1 / _BLOCK_WEEKS), F.lit(_DEFAULT_DAMPING))


def simulate_scenario_paths(trends: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return an array of current and simulated weekly coverage for each location and scenario."""
    n_scenarios = config.scenarios
    normal_quantiles = array_literal(
        (NormalDist().inv_cdf((i + 0.5) / n_scenarios) for i in range(n_scenarios)),
        "double",
    )

    def sample_regional_index(salt: str) -> Column:
        hash_value = F.xxhash64(
            F.lit(config.seed), F.lit(salt), "region_name", "scenario"
        )
        return F.pmod(hash_value, F.lit(n_scenarios)).cast("int")

    error = F.col("national_error") * F.get(normal_quantiles, "scenario")
    error += F.col("own_error") * F.get(
        normal_quantiles, sample_regional_index("growth")
    )
    growth = F.least(F.col("growth") + error, F.lit(_MAX_GROWTH))
    # The starting rate is measured at the latest block's midpoint and carries one week of error.
    week = F.col("week")
    damping = F.coalesce(F.lit(config.damping), "damping")
    damped_weeks = (1 - F.pow(damping, week + (_BLOCK_WEEKS - 1) / 2)) / (1 - damping)
    weekly_rate = F.col("pace") * F.exp(error + growth * damped_weeks)
    cumulative_window = Window.partitionBy("scenario", "region_name").orderBy(week)
    cumulative_demand = F.sum(F.when(week > 0, weekly_rate).otherwise(0.0)).over(
        cumulative_window
    )

    min_remaining, max_remaining = (
        F.greatest(share * F.col("population") - F.col("doses"), F.lit(0))
        for share in (F.col("lowest_ceiling"), 1)
    )
    # Average the national and regional draws. Squaring keeps most ceilings near the estimate.
    ceiling_draw = (F.col("scenario") + sample_regional_index("ceiling") + 1) / (
        2 * n_scenarios
    )
    remaining_doses = (
        min_remaining + (max_remaining - min_remaining) * ceiling_draw * ceiling_draw
    )
    added_doses = F.zeroifnull(
        remaining_doses * F.tanh(F.try_divide(cumulative_demand, remaining_doses))
    )

    weekly_projections = (
        trends.withColumn(
            "scenario", F.explode(F.sequence(F.lit(0), F.lit(n_scenarios - 1)))
        )
        # The small trends table has one partition, so repartition before exploding it by week.
        .repartition(
            min(n_scenarios, trends.sparkSession.sparkContext.defaultParallelism),
            "scenario",
        )
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(config.weeks))))
        .withColumn("doses", F.col("doses") + F.floor(added_doses))
    )
    point = F.struct(week, percent_of("doses", "population").alias("pct"))
    return (
        roll_up(
            weekly_projections, ["population", "doses"], within=["scenario", "week"]
        )
        .groupBy(*LOCATION_COLUMNS, "population", "scenario")
        .agg(F.sort_array(F.collect_list(point))["pct"].alias("path"))
    )
