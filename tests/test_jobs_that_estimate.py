"""Check that sketch- and sample-based estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from starcube.model import Position
from tests.building import parametrize_job
from tests.comparing import table_to_tuples

DATASETS = ["medium", "awkward", "empty"]


def _is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.1 * exact, 2)


@parametrize_job("approx_distinct_rollup", DATASETS)
def test_distinct_counts_are_within_tolerance_at_every_rollup_level(result, ask):
    rows = ask(
        """SELECT region, family, year, grouping(region, family, year), count(*),
                         count(DISTINCT shop), count(DISTINCT article)
                  FROM star GROUP BY ROLLUP (region, family, year) HAVING count(*) > 0"""
    )
    exact = {row[:4]: row[4:] for row in rows}
    assert result.num_rows == len(exact)
    for *key, fact_count, shop_count, article_count in table_to_tuples(result):
        exact_fact_count, exact_shop_count, exact_article_count = exact[tuple(key)]
        assert fact_count == exact_fact_count
        assert _is_close(shop_count, exact_shop_count) and _is_close(
            article_count, exact_article_count
        )


@parametrize_job("approx_profit_quantiles", DATASETS)
def test_quantile_rank_error_is_within_half_a_percent(result, ask):
    rows = ask(
        "SELECT family, year, list(profit::DOUBLE ORDER BY profit) FROM star GROUP BY ALL"
    )
    profits = {(family, year): values for family, year, values in rows}
    assert result.num_rows == len(profits)
    for family, year, fact_count, *estimates in table_to_tuples(result):
        values = profits[family, year]
        assert fact_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert values[0] <= estimate <= values[-1]
            assert bisect_left(values, estimate) <= (quantile + 0.005) * fact_count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * fact_count - 1


@parametrize_job("approx_heavy_names", ["large", "awkward", "empty"])
def test_reports_all_heavy_hitters_and_excludes_infrequent_names(result, ask):
    for kind in ("shop", "article"):
        counts = dict(ask(f"SELECT {kind}, count({kind}) FROM feed_rows GROUP BY ALL"))
        total = sum(counts.values())
        reported = {
            name: estimate
            for row_kind, name, estimate in table_to_tuples(result)
            if row_kind == kind
        }
        assert {
            name for name, count in counts.items() if count >= 0.005 * total
        } <= set(reported)
        for name, estimate in reported.items():
            assert counts[name] >= 0.004 * total
            assert abs(estimate - counts[name]) <= 0.001 * total


@parametrize_job("approx_cube_sizes", DATASETS)
def test_cube_sizes_are_within_tolerance_at_all_positions(result, ask):
    estimates = {
        Position(*levels): cell_count for *levels, cell_count in table_to_tuples(result)
    }
    assert result.num_rows == 64 and set(estimates) == set(Position.every())
    for position, cell_count in estimates.items():
        [(exact,)] = ask(
            f"SELECT count(DISTINCT ({', '.join(position.levels)})) FROM star"
        )
        assert _is_close(cell_count, exact) and (exact or not cell_count)


@parametrize_job("sampled_rollup_estimate", DATASETS)
def test_stratified_sample_has_exact_size_and_bounded_error_per_cell(result, ask):
    rows = ask(
        """SELECT land, category, year, count(*), sum(profit)::DOUBLE, stddev_pop(profit)
                  FROM star GROUP BY ALL"""
    )
    exact = {row[:3]: row[3:] for row in rows}
    assert result.num_rows == len(exact)
    for *cell, fact_count, sample_size, estimate in table_to_tuples(result):
        exact_fact_count, profit, stddev = exact[tuple(cell)]
        assert fact_count == exact_fact_count
        assert sample_size == min(fact_count, max(30, math.ceil(fact_count / 10)))
        tolerance = (
            0
            if sample_size == fact_count
            else 5 * fact_count * stddev / math.sqrt(sample_size)
        )
        assert estimate == pytest.approx(profit, abs=tolerance + 1e-6)
