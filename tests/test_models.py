"""Check models against known results and verify that holdout data does not leak into them."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcube.model import Warehouse
from starcube.models.anomalies import score_suspicious_facts
from starcube.models.classification import classify_articles
from starcube.models.elasticity import price_elasticity
from starcube.models.forecasting import forecast_monthly_units
from starcube.models.imputation import impute_missing_profit
from starcube.models.planning import balance_sales_plan
from starcube.models.restocking import (
    forecast_daily_category_units,
    forecast_leaf_demand,
)
from starcube.operators import approximate
from starcube.operators.approximate import stratified_sample
from starcube.plans.inputs import read_star
from starcube.runtime import stage
from tests.building import make_feed_record, make_input_table, make_star
from tests.comparing import collect_sorted_rows


def test_elasticity_for_exact_fit_constant_demand_and_single_price(spark):
    facts = [
        {"class": "exact", "salesunit": n * n, "profit": n, "price": 2}
        for n in range(1, 31)
    ]
    facts += [{"class": "flat", "salesunit": 1, "profit": n} for n in range(1, 31)]
    facts += [{"class": "one price", "salesunit": n, "profit": n} for n in range(1, 31)]
    facts += [{"class": "rare", "salesunit": n} for n in range(-5, 30)]
    assert collect_sorted_rows(price_elasticity(make_star(spark, facts))) == [
        ("exact", 30, pytest.approx(-2), pytest.approx(-np.log(4)), pytest.approx(1)),
        ("flat", 30, 0, 0, None),
        ("one price", 30, None, None, None),
    ]


@pytest.mark.parametrize("history", [10**9, 3])
def test_sales_plan_meets_targets_that_diverge_from_history(spark, history):
    last_year = date(2022, 1, 1)
    facts = [
        {"shop": n, "category": n, "salesunit": history, "day": last_year}
        for n in "abc"
    ]
    targets = {("a", "b"): 900, ("b", "a"): 1, ("b", "c"): 40, ("c", "c"): 7}
    facts += [
        {"shop": s, "category": c, "salesunit": units}
        for (s, c), units in targets.items()
    ]
    plan_pdf = balance_sales_plan(make_star(spark, facts)).toPandas()
    assert list(plan_pdf.groupby("shop").planned_units.sum()) == pytest.approx(
        [900, 41, 7], rel=1e-9
    )
    category_totals = plan_pdf.groupby("category").planned_units.sum()
    assert list(category_totals) == pytest.approx([1, 900, 47], rel=1e-9)


def test_sales_plan_meets_targets_for_many_categories_with_specialised_shops(spark):
    targets = {f"{n:03}": 100_000 + 5 * (n == 0) - 5 * (n == 1) for n in range(520)}
    base_facts = [
        {"shop": name, "category": name, "salesunit": 100_000} for name in targets
    ]
    facts = (
        [fact | {"day": date(2022, 1, 1)} for fact in base_facts]
        + base_facts[:1]
        + base_facts[2:]
    )
    facts += [
        base_facts[1] | {"salesunit": 99_995},
        base_facts[1] | {"category": "000", "salesunit": 5},
    ]
    plan_pdf = balance_sales_plan(make_star(spark, facts)).toArrow().to_pandas()
    assert dict(plan_pdf.groupby("category").planned_units.sum()) == pytest.approx(
        targets, rel=1e-9
    )
    assert list(plan_pdf.groupby("shop").planned_units.sum()) == pytest.approx(
        [1e5] * 520, rel=1e-9
    )


def test_monthly_forecast_captures_seasonality_and_ignores_holdout_months(spark):
    facts = [
        {"state": state, "day": date(year, month, 9), "salesunit": scale * month}
        for state, scale in (("small", 1), ("large", 3))
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    facts.append({"state": "small", "day": date(2023, 10, 1), "salesunit": 10**6})
    forecast_df = forecast_monthly_units(make_star(spark, facts)).orderBy(
        "state", "month_start"
    )
    seasonal_units = [10, 11, 12, 1, 2, 3]
    expected = [3 * units for units in seasonal_units] + seasonal_units
    assert [row.forecast_units for row in forecast_df.collect()] == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("months", "expected"), [(8, 100), (27, 121)])
def test_monthly_forecast_handles_short_history_and_growth_trend(
    spark, months, expected
):
    facts = [
        {"day": date(2021 + year, month + 1, 1), "salesunit": 100 + 10 * year}
        for year, month in (divmod(month_index, 12) for month_index in range(months))
    ]
    forecasts = forecast_monthly_units(make_star(spark, facts)).collect()
    assert [row.forecast_units for row in forecasts] == pytest.approx([expected] * 6)


def test_daily_forecast_beats_prior_year_mean_at_all_levels(spark, data_dirs):
    star_df = read_star(spark, data_dirs["large"])
    start = date(2023, 11, 6)
    days = 28
    sales_pdf = (
        star_df.where("salesunit > 0")
        .select("shop", "article", "day", "salesunit")
        .toPandas()
    )
    forecast_df = forecast_leaf_demand(star_df, days, start)
    holdout_pdf = sales_pdf[sales_pdf.day.between(start, start + timedelta(days - 1))]
    history_pdf = sales_pdf[
        sales_pdf.day.between(start - timedelta(365), start - timedelta(1))
    ]
    for levels in (["shop", "article"], ["shop"], ["article"]):
        predicted = forecast_df.groupBy(*levels).sum("forecast_units")
        predicted = predicted.toPandas().set_index(levels)
        actual = holdout_pdf.groupby(levels).salesunit.sum()
        baseline = history_pdf.groupby(levels).salesunit.sum() * days / 365
        model_error, baseline_error = (
            (estimate.sub(actual, fill_value=0) ** 2).sum()
            for estimate in (predicted.iloc[:, 0], baseline)
        )
        assert model_error < baseline_error, levels


def test_daily_forecast_totals_match_constant_demand(spark):
    facts = [
        dict(
            shop=shop,
            article=article,
            salesunit=units,
            day=date(2023, 1, 1) + timedelta(n),
        )
        for shop, article, units in (("a", "x", 1), ("a", "y", 2), ("b", "x", 7))
        for n in range(365)
    ]
    forecast_df = forecast_leaf_demand(make_star(spark, facts), days=7)
    weekly_units = dict(
        collect_sorted_rows(forecast_df.groupBy("shop").sum("forecast_units"))
    )
    assert weekly_units == pytest.approx({"a": 21, "b": 49})


def test_category_forecast_is_fully_allocated_to_non_null_articles(spark, data_dirs):
    sales_df = read_star(spark, data_dirs["small"]).where("salesunit > 0")
    start = date(2024, 1, 1)
    forecast_pdf = forecast_leaf_demand(sales_df, 7, start).toArrow().to_pandas()
    expected = {
        (c, day): units
        for c, day, units in forecast_daily_category_units(sales_df, start, 7).collect()
    }
    assert forecast_pdf.notna().all(axis=None)
    category_totals = forecast_pdf.groupby(["category", "day"]).forecast_units.sum()
    assert dict(category_totals) == pytest.approx(expected)


def test_misaligned_facts_are_flagged_as_suspicious(spark, data_dirs):
    star_df = read_star(spark, data_dirs["medium"]).where(
        "salesunit > 0 AND profit > 0 AND price > 0"
    )
    # Deliberately corrupt one month by shifting measures between its fact rows.
    window = "OVER (PARTITION BY year, month ORDER BY xxhash64(productid, locationid, timeid))"
    shifted_measures = {
        measure: F.expr(
            f"IF((year, month) = (2022, 5), lag({measure}, 1, 1) {window}, {measure})"
        )
        for measure in ("salesunit", "profit")
    }
    scores_df = score_suspicious_facts(star_df.withColumns(shifted_measures))
    grouped_scores = scores_df.groupBy(F.expr("trunc(day, 'month') = '2022-05-01'"))
    anomaly_rates = dict(
        collect_sorted_rows(grouped_scores.agg(F.expr("avg(int(is_suspicious))")))
    )
    assert anomaly_rates[True] > 0.6 and anomaly_rates[False] < 0.02


def _generate_assortments(num_shops, num_articles):
    rng = np.random.default_rng(0)
    probabilities = 1 / np.sqrt(np.arange(1, num_articles + 1))
    masks = (
        rng.random(num_articles) < probabilities * rng.choice([1, 2, 8])
        for _ in range(num_shops)
    )
    return {
        f"shop {n}": set(map(str, np.flatnonzero(mask))) for n, mask in enumerate(masks)
    }


def _nearest_shops(assortments, shop):
    overlaps = {
        other: len(assortments[shop] & assortments[other])
        for other in assortments
        if other != shop
    }
    ranked = sorted(
        (-n * n / len(assortments[other]), other) for other, n in overlaps.items() if n
    )
    return [other for _, other in ranked[:4]]


def test_imputation_learns_shop_discount_without_test_month_leakage(
    spark, chain_catalogue
):
    rows = [make_feed_record(n) for n in range(60)]
    rows += [
        make_feed_record(100 + n, shop="Shop Bonn", profit_raw="15") for n in range(40)
    ]
    test_month = datetime(2024, 2, 1)
    rows += [
        make_feed_record(200 + n, received_at=test_month, profit_raw="999")
        for n in range(200)
    ]
    rows += [
        make_feed_record(-1, shop="Shop Bonn", units_raw="-2", profit_raw="k.A."),
        make_feed_record(-2, shop="unknown", profit_raw="k.A."),
    ]
    predictions_df = impute_missing_profit(
        make_input_table(spark, "feed_rows", rows), chain_catalogue
    )
    assert collect_sorted_rows(
        predictions_df.groupBy("role", F.round("predicted_profit", 1)).count()
    ) == [
        ("imputed", -30, 1),
        ("test", 20, 200),
    ]


def test_article_classification_has_no_label_leakage(spark, chain_master):
    def predict(*articles):
        master = replace(
            chain_master, articleid=make_input_table(spark, "articleid", articles)
        )
        return collect_sorted_rows(classify_articles(master))

    other_articles = [
        (2, "Radio klein", 1, None),
        (3, "Radio groß", 1, None),
        (4, "Kocher klein", 2, None),
    ]
    as_radio, as_cooker, unlabelled = (
        predict((1, "Radio einmalig", label, None), *other_articles)[0]
        for label in (1, 2, None)
    )
    assert (
        as_radio[2:] == pytest.approx(as_cooker[2:]) == unlabelled[2:]
        and unlabelled[2] == 1
    )
    assert predict((1, "allein", 1, None), (2, "Waise", None, None)) == [
        (1, 1, None, None),
        (2, None, 1, 1.0),
    ]


def test_sampling_is_deterministic_per_seed_and_samples_duplicates_individually(
    sliced_spark, monkeypatch
):
    rows = {
        "productdim": [(1, "C", "F", "K", Decimal(1), "a")],
        "locationdim": [(1, "L", "R", "S", "s")],
        "timedim": [(1, date(2024, 1, 1), 1, 2024, 1)],
        "salesfact": [(1, 1, 1, 1, Decimal(max(n, 0))) for n in range(-2000, 2000)],
    }
    warehouse = Warehouse(
        **{name: make_input_table(sliced_spark, name, rows[name]) for name in rows}
    )
    repartitioned = replace(
        warehouse, salesfact=warehouse.salesfact.repartition(3, "profit")
    )

    def collect_sample(source, seed):
        return collect_sorted_rows(
            stratified_sample(source, seed=seed).select("profit", "weight")
        )

    sample = collect_sample(warehouse, 1)
    assert sample == collect_sample(repartitioned, 1) != collect_sample(warehouse, 2)
    assert len(sample) == 400 and 150 < sample.count((0, 10)) < 250

    # File-backed facts get their sampling keys during the scan, avoiding a group-by on all columns.
    def stage_with_shuffle_check(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert (
            df.sparkSession is not sliced_spark
            or "hashpartitioning(productid" not in plan
        )
        return stage(df)

    staged = replace(warehouse, salesfact=stage(warehouse.salesfact))
    monkeypatch.setattr(approximate, "stage", stage_with_shuffle_check)
    sample = collect_sample(staged, 1)
    assert sample == collect_sample(staged, 1) != collect_sample(staged, 2)
    assert len(sample) == 400 and 150 < sample.count((0, 10)) < 250
