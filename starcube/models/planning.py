"""Balance a shop-by-category sales plan to row and column targets, preserving the historical mix.

The plan is the base matrix scaled by one factor per shop and one per category. Shop factors are
derived from the category factors, so only one value per category is kept between passes over the
shops. The category factors minimise a convex objective. Newton's method converges in a few steps,
even on matrices where iterative proportional fitting would take thousands.

The Hessian is never materialised. Each Newton step is solved by block conjugate gradients, where
one pass over the shops computes the Hessian-vector products for a block of directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.crosstab import sum_units_by
from starcube.operators.star import filter_purchases
from starcube.runtime import checkpoint, collect_at_most, create_small_df

MAX_CATEGORIES = 100_000

_DIRECTIONS = 32
_CELLS_PER_BATCH = 1 << 21
_MAX_LOG_STEP = 3.0


class _FitState(NamedTuple):
    """Objective value, plan column sums and Hessian diagonal for a set of category factors."""

    cost: float
    sums: np.ndarray
    curvatures: np.ndarray


def _map_shop_partitions(
    shops_df: DataFrame,
    log_factors: np.ndarray,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of (shop batch, base units, scaled units)."""
    factors = np.exp(log_factors)
    chunk_size = max(1, _CELLS_PER_BATCH // max(len(log_factors), 1))

    def iter_weighted_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in (
            b[start : start + chunk_size]
            for b in batches
            for start in range(0, len(b), chunk_size)
        ):
            base = np.ones((len(chunk), len(factors)), np.int64)
            shop_idx = np.repeat(
                np.arange(len(chunk)), chunk["earlier"].value_lengths()
            )
            category_idx, units = (
                field.to_numpy() for field in chunk["earlier"].flatten().flatten()
            )
            base[shop_idx, category_idx] += units
            yield chunk, base, base * factors

    return shops_df.mapInArrow(
        lambda batches: func(iter_weighted_chunks(batches)), schema
    )


def _sum_per_category(
    shops_df: DataFrame, log_factors: np.ndarray, term_func: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum the matrix ``term_func(target, mix, total_weight)`` over all shops in a single pass."""

    def compute_partial_sums(chunks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        totals = 0
        for chunk, _, weights in chunks:
            total_weight = weights.sum(axis=1, keepdims=True)
            totals += term_func(
                chunk["target"].to_numpy()[:, None],
                weights / total_weight,
                total_weight,
            )
        yield pa.record_batch(
            {"cell": np.arange(np.size(totals)), "total": np.ravel(totals) + 0.0}
        )

    partial_sums_df = _map_shop_partitions(
        shops_df, log_factors, compute_partial_sums, "cell bigint, total double"
    )
    totals = partial_sums_df.groupBy("cell").sum("total").toArrow().sort_by("cell")[1]
    return totals.to_numpy().reshape(len(log_factors), -1)


def _evaluate(
    shops_df: DataFrame, log_factors: np.ndarray, targets: np.ndarray
) -> _FitState:
    def compute_term(
        target: np.ndarray, mix: np.ndarray, total_weight: np.ndarray
    ) -> np.ndarray:
        planned = target * mix
        return np.column_stack(
            [(planned * x).sum(axis=0) for x in (np.log(total_weight), 1, 1 - mix)]
        )

    costs, sums, curvatures = _sum_per_category(shops_df, log_factors, compute_term).T
    return _FitState(
        costs.sum() - targets @ log_factors, sums, curvatures + 1e-14 * sums
    )


def _solve(matmul: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system in a Krylov subspace that grows by one block per product."""
    size = len(rhs)
    block = np.column_stack(
        [rhs, np.random.default_rng(0).normal(size=(size, _DIRECTIONS - 1))]
    )
    basis = products = np.empty((size, 0))
    while True:
        new_basis = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = matmul(new_basis)
        basis = np.hstack([basis, new_basis])
        products = np.hstack([products, block])
        coefficients = np.linalg.lstsq(basis.T @ products, basis.T @ rhs, rcond=None)[0]
        residual_norm = np.linalg.norm(products @ coefficients - rhs)
        if residual_norm <= 1e-3 * np.linalg.norm(rhs) or basis.shape[1] == size:
            return basis @ coefficients


def _newton_step(
    shops_df: DataFrame, log_factors: np.ndarray, fit: _FitState, targets: np.ndarray
) -> np.ndarray:
    # Scaling all factors equally leaves the plan unchanged, so fix the largest category's factor.
    fixed_idx = int(targets.argmax())
    scale = np.delete(fit.curvatures, fixed_idx) ** -0.5

    def apply_hessian(block: np.ndarray) -> np.ndarray:
        directions = np.insert(scale[:, None] * block, fixed_idx, 0, axis=0)

        def compute_term(
            target: np.ndarray, mix: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            planned = target * mix
            return planned.sum(axis=0)[:, None] * directions - planned.T @ (
                mix @ directions
            )

        return scale[:, None] * np.delete(
            _sum_per_category(shops_df, log_factors, compute_term), fixed_idx, axis=0
        )

    step = np.insert(
        scale * _solve(apply_hessian, scale * np.delete(targets - fit.sums, fixed_idx)),
        fixed_idx,
        0,
    )
    return step * _MAX_LOG_STEP / max(np.abs(step).max(), _MAX_LOG_STEP)


def _fit_category_log_factors(
    shops_df: DataFrame, targets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Fit the log category factors using Newton's method with a backtracking line search."""
    log_factors = np.zeros(len(targets))
    fit = _evaluate(shops_df, log_factors, targets)
    step = np.log(targets / fit.sums)
    while np.abs(fit.sums / targets - 1).max() > tolerance:
        if step is None:
            step = _newton_step(shops_df, log_factors, fit, targets)
        trial = _evaluate(shops_df, log_factors + step, targets)
        # Allow some slack: near convergence the cost changes by less than its rounding error.
        if trial.cost <= fit.cost + 1e-12 * max(abs(fit.cost), targets.sum()):
            log_factors = log_factors + step
            fit = trial
            step = None
        else:
            step = step / 2
    return log_factors


def _build_shop_rows(
    cells: DataFrame, latest_year: int, categories: list[str]
) -> DataFrame:
    """Return each shop with a positive ``target`` and its ``earlier`` units by category index."""
    category_index_df = create_small_df(
        cells.sparkSession, [*enumerate(categories)], "slot int, category string"
    )
    return (
        cells.groupBy("shop", "category")
        .agg(
            F.expr(f"sum(IF(year = {latest_year}, units, 0)) AS target"),
            F.expr(f"sum(IF(year < {latest_year}, units, 0)) AS units"),
        )
        .join(F.broadcast(category_index_df), "category")
        .groupBy("shop")
        .agg(
            F.expr("sum(target) AS target"),
            F.expr("collect_list(struct(slot, units)) AS earlier"),
        )
        .where("target > 0")
    )


def balance_sales_plan(star: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Allocate the latest year's shop and category unit totals across all shop-category pairs.

    ``base_units`` is a pair's units in prior years plus one. The planned units of each shop and
    each category sum to its target within the relative ``tolerance``. Raises an error if there are
    more than ``MAX_CATEGORIES`` categories.
    """
    if tolerance < 1e-12:
        raise ValueError("floating-point sums cannot meet a tolerance below 1e-12")
    cells = checkpoint(sum_units_by(filter_purchases(star), "shop", "category", "year"))
    latest_year = cells.agg(F.max("year")).first()[0] or 0
    category_totals_df = (
        cells.where(f"year = {latest_year}").groupBy("category").sum("units")
    )
    names, targets = collect_at_most(
        category_totals_df, MAX_CATEGORIES, "categories"
    ).sort_by("category")
    categories = names.to_pylist()
    shops_df = checkpoint(_build_shop_rows(cells, latest_year, categories))
    log_factors = (
        _fit_category_log_factors(shops_df, targets.to_numpy() + 0.0, tolerance)
        if categories
        else np.zeros(0)
    )

    def build_plan_batches(chunks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for chunk, base, weights in chunks:
            planned = (
                weights * (chunk["target"].to_numpy() / weights.sum(axis=1))[:, None]
            )
            shop_idx, category_idx = np.divmod(np.arange(base.size), len(categories))
            keys = {
                "shop": chunk["shop"].take(shop_idx),
                "category": pa.array(categories).take(category_idx),
            }
            units = {"base_units": base.ravel(), "planned_units": planned.ravel()}
            yield pa.record_batch(keys | units)

    schema = "shop string, category string, base_units bigint, planned_units double"
    return _map_shop_partitions(shops_df, log_factors, build_plan_batches, schema)
