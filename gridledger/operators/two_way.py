"""Fit ``value = row factor x column factor`` to a matrix with missing entries.

The fitted values match the observed total of every row and column, which is the Poisson
maximum-likelihood fit. The number of rows is unbounded; columns are calendar months.

Given the column factors, each row factor has a closed form. That leaves one unknown per column,
which Newton's method solves in a few iterations even where iterative proportional fitting would
take thousands. The Hessian is never materialized: each step is solved by conjugate gradients, with
the executors computing Hessian-vector products, so each pass collects only a few values per column.
The preconditioner uses the Hessian's diagonal and a maximum spanning forest of the column links.
It is nearly exact both for dense matrices and for long chains of barely overlapping rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridledger.operators.forests import Forest, maximum_spanning_forest

MAX_ITERATIONS = 200
MAX_STEP_SIZE = 3.0

# Convergence tolerance for the column totals, just above the rounding error of their sums.
_PRECISION = 1e-12
_TINY = np.finfo(float).tiny


class ColumnFactors(NamedTuple):
    """The log factor and connected component label of each column.

    Columns are connected through observed cells. Factors are not comparable across components.
    """

    logs: list[float]
    groups: list[int]


class _FitStatistics(NamedTuple):
    """Per-column sums evaluated at a given set of factors.

    Attributes:
        likelihood: The column's contribution to the log-likelihood.
        shortfall: The gradient, equal to the observed total minus the fitted total.
        scale: Magnitude of the terms that cancel out in the gradient.
        diagonal: Diagonal entry of the Hessian of the negative log-likelihood.
        to_parent: Magnitude of the Hessian entry between the column and its parent in the forest.
    """

    likelihood: np.ndarray
    shortfall: np.ndarray
    scale: np.ndarray
    diagonal: np.ndarray
    to_parent: np.ndarray

    def error(self, residual: np.ndarray) -> float:
        return np.max(np.abs(residual) / (self.scale + _TINY))


class _Cells:
    """The observed cells of a batch. ``shares`` is each cell's fitted fraction of its row total."""

    def __init__(self, batch: pa.RecordBatch, log_factors: np.ndarray):
        self.columns, self.values = (
            array.flatten().to_numpy() for array in batch.columns
        )
        lengths = batch["columns"].value_lengths().to_numpy()
        self.rows = np.repeat(np.arange(len(lengths)), lengths)
        row_max = np.maximum.reduceat(
            log_factors[self.columns], np.cumsum(lengths) - lengths
        )
        factors = np.exp(log_factors[self.columns] - row_max[self.rows])
        self.shares = factors / self.row_sums(factors)
        self.fitted = self.shares * self.row_sums(self.values)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values)[self.rows]

    def balanced(self, values: np.ndarray) -> np.ndarray:
        """Center ``values`` so that each row sums to zero.

        For values that should already sum to zero, this keeps rounding error in high-weight rows
        from dominating low-weight rows, which may be the only link between two columns.
        """
        return values - self.shares * self.row_sums(values)


def fit_column_factors(df: DataFrame, initial_factors: list[float]) -> ColumnFactors:
    """Fit the column factors, starting from ``initial_factors``.

    ``df`` has two array columns: ``columns``, a row's observed columns as ascending indices into
    ``initial_factors``, and ``values``, the matching positive values. It is scanned once per pass.
    """
    df = df.select("columns", "values").filter("size(columns) > 1")
    log_factors = np.log(initial_factors)
    forest = maximum_spanning_forest(_neighbour_links(df), len(log_factors))

    def evaluate_fit(candidate: np.ndarray) -> _FitStatistics:
        terms_fn = partial(_fit_terms, parents=forest.parents)
        return _FitStatistics(
            *_column_sums(df, candidate, terms_fn, len(_FitStatistics._fields))
        )

    stats, step = evaluate_fit(log_factors), None
    for _ in range(MAX_ITERATIONS):
        tolerance = _PRECISION * max(1, np.abs(log_factors).max() / 100)
        if stats.error(stats.shortfall) <= tolerance:
            log_factors += forest.solve(
                stats.diagonal, stats.to_parent, _center_gradient(stats, forest)
            )
            return ColumnFactors(log_factors.tolist(), forest.roots.tolist())
        if step is None:
            step = _newton_step(df, log_factors, stats, forest, tolerance)
        trial_stats = evaluate_fit(log_factors + step)
        log_likelihood = stats.likelihood.sum()
        if trial_stats.likelihood.sum() >= log_likelihood - _PRECISION * abs(
            log_likelihood
        ):
            log_factors = log_factors + step
            stats = trial_stats
            step = None
        else:
            step = step / 2
    raise ArithmeticError(
        f"The column factors did not settle in {MAX_ITERATIONS} steps"
    )


def _neighbour_links(df: DataFrame) -> DataFrame:
    """Build edges between a row's consecutive columns, weighted by approximate Hessian entries."""
    pairs_df = df.selectExpr(
        "aggregate(`values`, 0D, (sum, value) -> sum + value) AS total",
        """inline(transform(sequence(1, size(columns) - 1), at -> struct(
            columns[at - 1] AS low, columns[at] AS high, `values`[at - 1] * `values`[at] AS both
        )))""",
    )
    return pairs_df.groupBy("low", "high").agg(F.sum(col("both") / col("total")))


def _center_gradient(stats: _FitStatistics, forest: Forest) -> np.ndarray:
    """Remove rounding error so that the gradient sums to zero in each connected component."""
    excess, scale = (
        np.bincount(forest.roots, weights) for weights in (stats.shortfall, stats.scale)
    )
    return stats.shortfall - stats.scale * (excess / (scale + _TINY))[forest.roots]


def _newton_step(
    df: DataFrame,
    log_factors: np.ndarray,
    stats: _FitStatistics,
    forest: Forest,
    tolerance: float,
) -> np.ndarray:
    """Compute an inexact Newton step for the log factors, solving only to its expected accuracy."""
    residual = _center_gradient(stats, forest)
    error = stats.error(residual)
    cg_tolerance = max(min(error, 0.1) * error, tolerance / 4)
    step = np.zeros_like(log_factors)
    direction = np.zeros_like(log_factors)
    rho = 1.0
    for _ in log_factors:
        preconditioned = forest.solve(stats.diagonal, stats.to_parent, residual)
        direction = preconditioned + direction * (residual @ preconditioned) / rho
        rho = residual @ preconditioned
        (hessian_product,) = _column_sums(
            df, log_factors, partial(_curvature_terms, direction=direction), 1
        )
        alpha = rho / max(direction @ hessian_product, _TINY)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        if stats.error(residual) <= cg_tolerance:
            break
    return (
        step
        * MAX_STEP_SIZE
        / max(np.abs(step - step[forest.parents]).max(), MAX_STEP_SIZE)
    )


def _fit_terms(cells: _Cells, parents: np.ndarray) -> _FitStatistics:
    residuals = cells.balanced(cells.values - cells.fitted)
    diagonal = cells.fitted * (1 - cells.shares)
    cell_ids = cells.rows * len(parents) + cells.columns
    parent_ids = cells.rows * len(parents) + parents[cells.columns]
    parent_indices = np.searchsorted(cell_ids, parent_ids).clip(max=len(cell_ids) - 1)
    has_parent = (cell_ids[parent_indices] == parent_ids) & (parent_ids != cell_ids)
    return _FitStatistics(
        likelihood=cells.values * np.log(cells.shares + _TINY),
        shortfall=residuals,
        scale=diagonal + np.abs(residuals),
        diagonal=diagonal,
        to_parent=cells.fitted * cells.shares[parent_indices] * has_parent,
    )


def _curvature_terms(cells: _Cells, direction: np.ndarray) -> list[np.ndarray]:
    delta = direction[cells.columns]
    return [
        cells.balanced(cells.fitted * (delta - cells.row_sums(cells.shares * delta)))
    ]


def _column_sums(
    df: DataFrame,
    log_factors: np.ndarray,
    terms_fn: Callable[[_Cells], Iterable[np.ndarray]],
    count: int,
) -> np.ndarray:
    """Sum each of the ``count`` arrays from ``terms_fn`` by column, in one pass over ``df``."""
    num_columns = len(log_factors)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, num_columns))
        for batch in batches:
            cells = _Cells(batch, log_factors)
            sums += [
                np.bincount(cells.columns, term, num_columns)
                for term in terms_fn(cells)
            ]
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"entry": indices, "amount": sums.flat[indices]})

    partial_sums_df = df.mapInArrow(sum_partition, "entry long, amount double")
    indices, amounts = partial_sums_df.groupBy("entry").sum("amount").toArrow().columns
    totals = np.zeros((count, num_columns))
    totals.flat[indices.to_numpy()] = amounts.to_numpy()
    return totals
