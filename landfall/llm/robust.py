"""Minimum covariance determinant (MCD) estimation for many groups at once, in Spark SQL.

Points are rows with a ``cohort`` and coordinates ``x0``, ``x1`` and so on. An estimate is a row with
the cohort, its centre ``m<i>`` and the Cholesky factor ``l<i>_<j>`` of its covariance matrix.
Estimates stay in DataFrames, so there is no limit on the number of cohorts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    least,
    lit,
    percentile,
    rint,
    row_number,
    var_pop,
)

from landfall.llm.frames import materialize

MAX_STEPS = 20
# Iteration stops when no cohort's determinant decreases by more than this fraction.
CONVERGENCE_TOLERANCE = 0.02
# Points are ranked in log-scale bins of squared distance, each this factor wider than the last.
DISTANCE_BIN_RATIO = 1.05

_NORMAL_IQR = 1.349


def fit_min_covariance(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
    scratch_dir: str,
) -> DataFrame:
    """Fit an MCD estimate for each cohort from the closest `support_fraction` of its points.

    Concentration steps (Rousseeuw and Van Driessen, 1999) run from two initial estimates, and the
    result with the smaller determinant is returned. Every step scans all points.

    Args:
        min_stddevs: Minimum standard deviation for each coordinate. Keeps the covariance matrix
            non-singular when most points share a value, and down-weights differences that small.
    """
    estimates = materialize(
        _factorize_covariance(_initial_estimates(points, min_stddevs), min_stddevs),
        scratch_dir,
    )
    for step in range(MAX_STEPS):
        distances = with_distance(
            points.join(estimates.join_side, "cohort"), len(min_stddevs)
        )
        moments = _run_concentration_step(distances, len(min_stddevs), support_fraction)
        estimates = materialize(
            _factorize_covariance(moments, min_stddevs), scratch_dir
        )
        # Skip the first convergence check: the initial determinant is not computed from a subset.
        if (
            step
            and estimates.rows.filter(
                f"last_log_det - log_det >= {CONVERGENCE_TOLERANCE}"
            ).isEmpty()
        ):
            break
    by_determinant = Window.partitionBy("cohort").orderBy(
        F.round("log_det", 9), "start"
    )
    rank = row_number().over(by_determinant)
    best = estimates.rows.withColumn("rank", rank).filter("rank = 1")
    return best.drop("rank", "start", "last_log_det")


def with_distance(points_and_estimates: DataFrame, dimensions: int) -> DataFrame:
    """Add the Mahalanobis ``squared_distance`` to points that have been joined to an estimate."""
    whitened = [
        f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
        for i in range(dimensions)
    ]
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(dimensions))
    return points_and_estimates.selectExpr(
        "*", *whitened, f"{sum_of_squares} AS squared_distance"
    )


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        is_below = _chi_squared_cdf(middle, degrees_of_freedom) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_squared_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-squared CDF using the power series of the incomplete gamma function."""
    powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def _lower_triangle(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _initial_estimates(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Compute two initial estimates per cohort: from mean and variance, and from median and IQR."""
    aggregations, moments = [], []
    for i, min_stddev in enumerate(min_stddevs):
        # Rounding leaves few distinct values, so exact quartiles need little memory.
        rounded = rint(col(f"x{i}") / (min_stddev / 8)) * (min_stddev / 8)
        aggregations += [
            avg(f"x{i}").alias(f"mean{i}"),
            var_pop(f"x{i}").alias(f"variance{i}"),
            percentile(rounded, [0.25, 0.5, 0.75]).alias(f"q{i}"),
        ]
        robust_variance = f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)"
        moments += [
            f"if(start = 'mean', mean{i}, q{i}[1]) AS m{i}",
            f"if(start = 'mean', variance{i}, {robust_variance}) AS c{i}_{i}",
            *(f"0D AS c{i}_{j}" for j in range(i)),
        ]
    return (
        points.groupBy("cohort")
        .agg(*aggregations)
        .selectExpr("*", "explode(array('mean', 'median')) AS start")
        .selectExpr("cohort", "start", "0D AS last_log_det", *moments)
    )


def _run_concentration_step(
    distances: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Compute the mean and covariance of each cohort's closest points.

    Sums are pre-aggregated by distance bin before the shuffle, so no cohort is sorted or sent to a
    single task. The boundary bin gets a fractional weight so that `support_fraction` is met exactly.
    """
    pairs = _lower_triangle(dimensions)
    terms = {f"s{i}": f"x{i}" for i in range(dimensions)}
    terms |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in pairs}
    distance_bin = expr(
        f"floor(log({DISTANCE_BIN_RATIO}, squared_distance + 0.01)) AS shell"
    )
    bin_sums = distances.groupBy("cohort", "start", distance_bin).agg(
        expr("count(*) AS n"),
        expr("max(log_det) AS last_log_det"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    window = Window.partitionBy("cohort", "start")
    remaining = (
        support_fraction * F.sum("n").over(window)
        - F.sum("n").over(window.orderBy("shell"))
        + col("n")
    )
    support_bins = bin_sums.withColumn(
        "share", least(remaining / col("n"), lit(1.0))
    ).filter("share > 0")
    means = support_bins.groupBy("cohort", "start").agg(
        expr("max(last_log_det) AS last_log_det"),
        *(expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms),
    )
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    cutoff = chi_squared_quantile(support_fraction, dimensions)
    correction = support_fraction / _chi_squared_cdf(cutoff, dimensions + 2)
    return means.selectExpr(
        *("cohort", "start", "last_log_det"),
        *(f"s{i} AS m{i}" for i in range(dimensions)),
        *(f"{correction}D * (s{i}_{j} - s{i} * s{j}) AS c{i}_{j}" for i, j in pairs),
    )


def _factorize_covariance(
    moments: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Replace ``c<i>_<j>`` with the Cholesky factor and ``log_det`` of the regularized covariance."""
    pairs = _lower_triangle(len(min_stddevs))
    cholesky_exprs = []
    for i, j in pairs:
        residual = f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        entry = (
            f"sqrt({residual} + {min_stddevs[i] ** 2}D)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        cholesky_exprs.append(f"{entry} AS l{i}_{j}")
    log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(len(min_stddevs)))
    factored = moments.selectExpr("*", *cholesky_exprs, f"{log_det} AS log_det")
    return factored.drop(*(f"c{i}_{j}" for i, j in pairs))
