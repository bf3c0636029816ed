"""Minimum covariance determinant (MCD) estimation for many groups of points in parallel.

A concentration step (Rousseeuw and Van Driessen, 1999) recomputes a group's centre and covariance
from the points closest to the previous estimate. Here each step is an aggregation: moments are
summed over narrow distance buckets (shells), and the innermost shells are combined until they cover
enough points. All points are used, without collecting or sorting the points of any group.

Point DataFrames have a ``group`` column and an array column ``x``. Estimate DataFrames have a
``group`` column and an ``estimate`` struct with the ``centre``, ``covariance``, inverse Cholesky
factor and log determinant.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    expr,
    floor,
    lit,
    log2,
    median,
    rint,
    sort_array,
    struct,
)

from candlewick.llm.arrays import (
    as_lists,
    as_structs,
    flatten_to_numpy,
    lengths_to_offsets,
)
from candlewick.operators.lookup import lookup_join_salted
from candlewick.workspace import materialize

_ESTIMATE_SCHEMA = "centre ARRAY<DOUBLE>, covariance ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_det DOUBLE"
_SHELLS_PER_DOUBLING = 8


class ConcentrationConfig(NamedTuple):
    """Configuration for the concentration steps.

    ``resolution`` is the minimum standard deviation of each coordinate. It keeps the covariance
    non-singular when most points are identical. ``support`` is the fraction of points used for an
    estimate. The initial estimate acts as a prior with weight ``prior_points``, so small groups
    stay close to it. Iteration stops when every log determinant changes by less than
    ``tolerance``, or after ``max_steps``.
    """

    resolution: Sequence[float]
    support: float = 0.75
    prior_points: float = 40
    tolerance: float = 0.05
    max_steps: int = 10


def median_estimates(points: DataFrame, resolution: Sequence[float]) -> DataFrame:
    """Return robust initial estimates: each group's coordinate-wise median and minimum covariance."""
    # Rounding bounds the number of distinct values that the exact median has to count.
    medians = [
        median(rint(col("x")[i] * 8 / r) * r / 8) for i, r in enumerate(resolution)
    ]
    scale = np.array(resolution, float)
    estimate = struct(
        array(*medians).alias("centre"),
        lit([0.0] * len(scale) ** 2).alias("covariance"),
        lit(np.diag(1 / scale).ravel().tolist()).alias("whitening"),
        lit(float(2 * np.log(scale).sum())).alias("log_det"),
    )
    return materialize(
        points.groupBy("group").agg(estimate.alias("estimate")), "medians"
    )


def run_concentration_steps(
    points: DataFrame, initial_estimates: DataFrame, config: ConcentrationConfig
) -> DataFrame:
    """Refine the materialized ``initial_estimates`` with concentration steps."""
    n_dims = len(config.resolution)
    terms = ["1D", *(f"x[{i}]" for i in range(n_dims))]
    sum_exprs = [
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(n_dims + 1))
    ]
    moments = expr(f"array({', '.join(sum_exprs)})").alias("moments")
    shell = floor(log2(squared_distance(n_dims) + 1e-3) * _SHELLS_PER_DOUBLING).alias(
        "shell"
    )
    sorted_moments = sort_array(collect_list(struct("shell", "moments")))[
        "moments"
    ].alias("shells")

    @arrow_udf(_ESTIMATE_SCHEMA)
    def estimate_from_inner_shells(shells: pa.Array, prior: pa.Array) -> pa.Array:
        return _inner_estimates(shells, prior, config)

    estimates = initial_estimates.withColumn("prior", col("estimate"))
    for _ in range(config.max_steps):
        joined = lookup_join_salted(
            points, estimates.select("group", "estimate"), "group", "x"
        )
        shells = (
            joined.groupBy("group", shell)
            .agg(moments)
            .groupBy("group")
            .agg(sorted_moments)
        )
        updated_estimates = shells.join(estimates, "group").select(
            "group",
            "prior",
            col("estimate.log_det").alias("log_det_before"),
            estimate_from_inner_shells("shells", "prior").alias("estimate"),
        )
        estimates = materialize(updated_estimates, "estimates")
        log_det_delta = F.abs(col("estimate.log_det") - col("log_det_before"))
        if estimates.filter(log_det_delta >= config.tolerance).isEmpty():
            break
    return estimates.select("group", "estimate")


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``estimate`` in ``n_dims`` dimensions."""

    def build_whitening_expr(i: int) -> str:
        template = "estimate.whitening[{}] * (x[{j}] - estimate.centre[{j}])"
        return " + ".join(template.format(i * n_dims + j, j=j) for j in range(i + 1))

    return expr(" + ".join(f"pow({build_whitening_expr(i)}, 2)" for i in range(n_dims)))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom.

    A normally distributed point lies within this squared distance with the given ``probability``.
    """
    grid = _distance_grid(dof)
    return float(np.interp(probability, _chi_square_cdf(grid, dof), grid))


def _distance_grid(dof: int) -> np.ndarray:
    return np.linspace(1e-3, math.sqrt(80 + 4 * dof), 4000) ** 2


def _chi_square_cdf(values: np.ndarray, dof: int) -> np.ndarray:
    """Compute the chi-square CDF using the series for the regularized incomplete gamma function."""
    shape, half_values = dof / 2, values / 2
    term = np.exp(shape * np.log(half_values) - half_values - math.lgamma(shape + 1))
    total = np.zeros_like(half_values)
    for k in range(1, int(values.max()) + 50):
        total += term
        term = term * half_values / (shape + k)
    return total


def _consistency_factors(support_fractions: np.ndarray, dof: int) -> np.ndarray:
    """Return covariance corrections for normal data trimmed to its inner ``support_fractions``."""
    grid = _distance_grid(dof)
    cdf = _chi_square_cdf(grid, dof)
    return np.interp(support_fractions, cdf, cdf / _chi_square_cdf(grid, dof + 2))


def _inner_estimates(
    shells: pa.Array, prior: pa.Array, config: ConcentrationConfig
) -> pa.Array:
    """Compute each group's estimate from its inner shells, giving the last a fractional weight."""
    n_dims = len(config.resolution)
    n_groups = len(shells)
    n_shells = flatten_to_numpy(shells.value_lengths())
    starts = lengths_to_offsets(n_shells)[:-1]
    shell_sums = flatten_to_numpy(shells).reshape(n_shells.sum(), -1)
    counts = shell_sums[:, 0]
    n_points = np.add.reduceat(counts, starts)
    support_sizes = (
        config.support * (n_points + config.prior_points) - config.prior_points
    )
    preceding_counts = np.cumsum(counts) - counts
    shell_weights = np.clip(
        (
            np.repeat(support_sizes + preceding_counts[starts], n_shells)
            - preceding_counts
        )
        / counts,
        0,
        1,
    )

    moments = np.zeros((n_groups, n_dims + 1, n_dims + 1))
    rows, columns = np.tril_indices(n_dims + 1)
    inner_sums = np.add.reduceat(shell_sums * shell_weights[:, None], starts)
    moments[:, rows, columns] = moments[:, columns, rows] = inner_sums
    n_inner = moments[:, :1, :1]
    totals = moments[:, 1:, :1]
    products = moments[:, 1:, 1:]

    prior_centre = flatten_to_numpy(prior.field("centre")).reshape(n_groups, n_dims, 1)
    prior_covariance = flatten_to_numpy(prior.field("covariance")).reshape(
        n_groups, n_dims, n_dims
    )
    total_weight = n_inner + config.prior_points
    centre = (totals + config.prior_points * prior_centre) / total_weight
    scatter = (
        products
        - totals * centre.mT
        - centre * totals.mT
        + n_inner * centre * centre.mT
    )
    scatter *= _consistency_factors(n_inner / n_points[:, None, None], n_dims)
    covariance = (scatter + config.prior_points * prior_covariance) / total_weight

    cholesky_factor = np.linalg.cholesky(
        covariance + np.diag(np.square(config.resolution))
    )
    as_matrix_lists = partial(as_lists, lengths=np.full(n_groups, n_dims * n_dims))
    return as_structs(
        centre=as_lists(centre.ravel(), np.full(n_groups, n_dims)),
        covariance=as_matrix_lists(covariance.ravel()),
        whitening=as_matrix_lists(np.linalg.inv(cholesky_factor).ravel()),
        log_det=2 * np.linalg.slogdet(cholesky_factor).logabsdet,
    )
