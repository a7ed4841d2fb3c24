"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using DataFrame operations.

The estimate is the mean and covariance of the subset of a group with the smallest covariance
determinant. It is fitted by concentration steps (Rousseeuw and Van Driessen, 1999): rank the rows
by their distance under the current estimate, then refit on the nearest. Each step pre-aggregates
moments into narrow distance bands before the shuffle, so no task has to hold all of a group's rows.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    posexplode,
    rint,
    sort_array,
    struct,
    when,
)

from dialmart.operators.joins import skew_join
from dialmart.operators.quantiles import with_cumulative_counts, percentile
from dialmart.session import materialize

# Coordinates are rounded to multiples of this power of two, so that their sums are exact in any order.
_GRID_STEP = 2.0**-10
_BANDS_PER_E_FOLD = 32
_REWEIGHTING_QUANTILE = 0.975
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at `value`, using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at `probability` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def snap_to_grid(coordinates: Sequence[Column]) -> Column:
    """Quantize `coordinates` into a `vector` column for `fit_robust_estimates`."""
    return array(
        *[rint(coordinate / _GRID_STEP) * _GRID_STEP for coordinate in coordinates]
    )


def squared_distance(n_dims: int) -> Column:
    """Compute the squared Mahalanobis distance of `vector` from an estimate's `centre` and `whitener` columns."""
    components = (
        " + ".join(
            f"whitener[{i * (i + 1) // 2 + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def fit_robust_estimates(
    points_df: DataFrame,
    min_stddevs: Sequence[float],
    support: float = 0.6,
    min_rows: int = 30,
    max_steps: int = 20,
) -> DataFrame:
    """Fit a robust `centre` and `whitener` to the `vector` values of each `scope` with at least `min_rows` points.

    The whitener is the inverse Cholesky factor of the covariance, stored as a row-major lower triangle.
    Iteration starts from the coordinate-wise median and converges when no determinant changes by over 1%.
    A final reweighting step refits on all points not rejected as outliers.

    Args:
        min_stddevs: a standard deviation per coordinate, whose square is added to the variance. This
            regularization keeps the covariance invertible when most points share a coordinate's value.
        support: the fraction of each scope assumed to be inliers.
    """
    n_dims = len(min_stddevs)

    def weight_by_support(count: Column) -> Column:
        remaining_support = support * col("in_group") - (col("up_to_here") - count)
        return greatest(lit(0.0), least(lit(1.0), remaining_support / count))

    def weight_inliers(count: Column) -> Column:
        is_inlier = col("band") <= _distance_band(
            lit(chi_square_quantile(_REWEIGHTING_QUANTILE, n_dims))
        )
        return when(is_inlier, 1.0).otherwise(weight_by_support(count))

    estimates_df = materialize(_initial_estimates(points_df, min_stddevs, min_rows))
    for _ in range(max_steps):
        estimates_df = materialize(
            _refit(points_df, estimates_df, weight_by_support, support, min_stddevs)
        )
        if estimates_df.filter(
            col("change").isNull() | (col("change") > _CONVERGENCE_TOLERANCE)
        ).isEmpty():
            break
    reweighted_df = _refit(
        points_df, estimates_df, weight_inliers, _REWEIGHTING_QUANTILE, min_stddevs
    )
    return materialize(reweighted_df.select("scope", "centre", "whitener"))


def _distance_band(distance: Column) -> Column:
    return floor(log(distance + 1e-3) * _BANDS_PER_E_FOLD)


def _lower_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i + 1)]


def _initial_estimates(
    points_df: DataFrame, min_stddevs: Sequence[float], min_rows: int
) -> DataFrame:
    """Initialize location from the median and scale from the nearer quartile, which is robust to one-sided outliers."""
    grouped = points_df.select(
        "scope", posexplode("vector").alias("axis", "value")
    ).groupBy("scope", "axis", "value")
    q1, median, q3 = (percentile("value", percent) for percent in (25, 50, 75))
    scale = least(median - q1, q3 - median) / math.sqrt(chi_square_quantile(0.5, 1))
    axis_stats_df = (
        with_cumulative_counts(
            grouped.count().repartition("scope"),
            ["scope", "axis"],
            "value",
            col("count"),
        )
        .filter(col("in_group") >= min_rows)
        .groupBy("scope", "axis")
        .agg(
            struct("axis", median.alias("median"), scale.alias("spread")).alias(
                "summary"
            )
        )
        .groupBy("scope")
        .agg(sort_array(collect_list("summary")).alias("axes"))
    )
    whitener = [
        1 / hypot(col("axes")[i].spread, min_stddevs[i]) if i == j else lit(0.0)
        for i, j in _lower_triangle_indices(len(min_stddevs))
    ]
    return axis_stats_df.select(
        "scope",
        col("axes.median").alias("centre"),
        array(*whitener).alias("whitener"),
        lit(None).cast("double").alias("log_determinant"),
    )


def _refit(
    points_df: DataFrame,
    estimates_df: DataFrame,
    weight_fn: Callable[[Column], Column],
    coverage: float,
    min_stddevs: Sequence[float],
) -> DataFrame:
    """Refit on the distance bands weighted by `weight_fn`, treated as the central `coverage` fraction of a normal sample."""
    n_dims = len(min_stddevs)
    moment_exprs = {f"sum_{i}": f"vector[{i}]" for i in range(n_dims)}
    moment_exprs |= {
        f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _lower_triangle_indices(n_dims)
    }
    bands_df = (
        skew_join(points_df, estimates_df, "scope", "inner")
        .groupBy(
            "scope",
            col("log_determinant").alias("before"),
            _distance_band(squared_distance(n_dims)).alias("band"),
        )
        .agg(
            F.count("*").alias("count"),
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in moment_exprs.items()],
        )
    )
    means_df = (
        with_cumulative_counts(bands_df, ["scope"], "band", col("count"))
        .withColumn("weight", weight_fn(col("count")))
        .groupBy("scope", "before")
        .agg(
            *[
                F.expr(f"sum(weight * {name}) / sum(weight * count) AS mean{name[3:]}")
                for name in moment_exprs
            ]
        )
    )
    consistency_factor = coverage / chi_square_cdf(
        chi_square_quantile(coverage, n_dims), n_dims + 2
    )
    covariance = {
        f"cov_{i}_{j}": F.expr(f"mean_{i}_{j} - mean_{i} * mean_{j}")
        * consistency_factor
        + (i == j) * min_stddevs[i] ** 2
        for i, j in _lower_triangle_indices(n_dims)
    }
    log_determinant = -2 * reduce(add, (log(f"white_{i}_{i}") for i in range(n_dims)))
    return _with_inverse_cholesky(means_df.withColumns(covariance), n_dims).select(
        "scope",
        array(*[f"mean_{i}" for i in range(n_dims)]).alias("centre"),
        array(*[f"white_{i}_{j}" for i, j in _lower_triangle_indices(n_dims)]).alias(
            "whitener"
        ),
        log_determinant.alias("log_determinant"),
        F.abs(log_determinant - col("before")).alias("change"),
    )


def _with_inverse_cholesky(df: DataFrame, n_dims: int) -> DataFrame:
    """Add the inverse Cholesky factor as `white_i_j` columns, computed from `cov_i_j` one matrix row at a time."""
    for i in range(n_dims):
        factor = {
            f"factor_{j}": " + ".join(
                f"white_{j}_{k} * cov_{i}_{k}" for k in range(j + 1)
            )
            for j in range(i)
        }
        residual = " - ".join(
            [f"cov_{i}_{i}", *[f"pow(factor_{j}, 2)" for j in range(i)]]
        )
        dot_products = [
            " + ".join(f"factor_{k} * white_{k}_{j}" for k in range(j, i))
            for j in range(i)
        ]
        inverse = {
            f"white_{i}_{j}": f"-white_{i}_{i} * ({dot_products[j]})" for j in range(i)
        }
        for exprs in (factor, {f"white_{i}_{i}": f"1 / sqrt({residual})"}, inverse):
            df = df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
    return df
